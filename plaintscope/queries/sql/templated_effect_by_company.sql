SELECT part AS company, sum(if(level = 'Templated', observed, 0))::BIGINT AS templated, n, chi2, dof, p_value, cramers_v
FROM test_cells JOIN test_results USING (test, part)
WHERE test = 'company'
GROUP BY ALL
