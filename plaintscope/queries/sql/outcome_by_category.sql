SELECT coalesce(n, 0) AS n, coalesce(chi2, 0) AS chi2, coalesce(dof, 0) AS dof, coalesce(p_value, 1) AS p_value,
    cramers_v, strength
FROM (VALUES ('category')) wanted (test) LEFT JOIN test_results USING (test)
