SELECT test, part, level, outcome, coalesce(seen, 0) AS observed, row_total, column_total,
    100 * observed / row_total AS row_pct,
    row_total * column_total / sum(observed) OVER (PARTITION BY test, part) AS expected
FROM (SELECT test, part, level, count(*) AS row_total FROM tested_pairs GROUP BY ALL)
JOIN (SELECT test, part, outcome, count(*) AS column_total FROM tested_pairs GROUP BY ALL) USING (test, part)
LEFT JOIN (SELECT *, count(*) AS seen FROM tested_pairs GROUP BY ALL) USING (test, part, level, outcome)
