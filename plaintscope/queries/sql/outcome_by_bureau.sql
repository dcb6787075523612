SELECT level AS bureau, outcome AS outcome3, observed, row_pct, n, chi2, dof, p_value, cramers_v
FROM test_cells JOIN test_results USING (test, part)
WHERE test = 'bureau'
