SELECT coalesce(category, 'TOTAL') AS category, count(*) AS narratives,
    count(*) FILTER (narrative_clean = '') AS emptied, 100 * emptied / nullif(narratives, 0) AS emptied_pct
FROM texts
GROUP BY ROLLUP (texts.category)
