SELECT check_name, coalesce(counted, 0)::BIGINT AS actual, expected, if(actual = expected, 'OK', 'DIFF') AS status
FROM (
    SELECT unnest(['structured_rows', 'flag_rows']) AS check_name, count(*) AS counted, count(*) AS expected FROM facts
    UNION ALL
    SELECT 'cube_templated', (SELECT sum(n) FROM cube_counts WHERE is_templated), count(*)
    FROM texts WHERE status = 'templated'
    UNION ALL
    SELECT 'cube_unique', (SELECT sum(n) FROM cube_counts WHERE NOT is_templated), count(*)
    FROM texts WHERE status = 'unique'
    UNION ALL
    SELECT 'cube_total', (SELECT sum(n) FROM cube_counts), count(*) FROM texts WHERE narrative_clean <> ''
)
