SELECT position, test_name, coalesce(n, 0) AS n, coalesce(chi2, 0) AS chi2, coalesce(dof, 0) AS dof,
    coalesce(p_value, 1) AS p_value, cramers_v, strength
FROM (VALUES
    (1, 'Outcome x Bureau (within CR)', 'bureau', ''),
    (2, 'Outcome x Category', 'category', ''),
    (3, 'Outcome x Top-company (CONFOUNDED)', 'top_company', ''),
    (4, 'Outcome x Templated (CR narratives)', 'templated', 'outcome3')
) wanted (position, test_name, test, part)
LEFT JOIN test_results USING (test, part)
