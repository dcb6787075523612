SELECT selection, year, category, sum(n)::BIGINT AS narratives, sum(if(is_templated, n, 0))::BIGINT AS templated,
    templated / narratives AS templated_share
FROM (
    SELECT 'all' AS selection, * FROM cube_counts
    UNION ALL SELECT 'recent', * FROM cube_counts WHERE category IN ('Debt collection', 'Credit card') AND year >= 2020
    UNION ALL SELECT 'bureaus', * FROM cube_counts WHERE company IN (SELECT company FROM bureaus) AND year >= 2015
)
WHERE year < 2026
GROUP BY selection, year, category
