SELECT 'share_pct' AS metric, category AS subject, pct AS value FROM category_counts
UNION ALL SELECT 'untimely_pct', category, untimely_pct FROM timeliness WHERE category <> 'TOTAL'
UNION ALL SELECT 'timely_pct', category, timely_pct FROM timeliness WHERE category = 'TOTAL'
UNION ALL
SELECT 'reporting_volume', year::VARCHAR, count(*) FILTER (category = 'Credit reporting')
FROM (VALUES (2022), (2025)) wanted (year) LEFT JOIN facts USING (year)
GROUP BY year
UNION ALL
SELECT unnest(['templated_within', 'within_pct']), year::VARCHAR, unnest([templated_within, within_pct])
FROM (VALUES (2015), (2025)) wanted (year) LEFT JOIN template_years USING (year)
