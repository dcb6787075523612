SELECT level AS category, outcome AS outcome3, observed, row_total, column_total, row_pct, expected,
    (observed - expected) / sqrt(expected) AS residual
FROM test_cells
WHERE test = 'category'
