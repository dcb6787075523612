SELECT coalesce(category, 'TOTAL') AS category, count(*) AS narratives,
    count(*) FILTER (NOT is_first) AS removed, count(*) FILTER (is_first) AS kept,
    100 * removed / nullif(narratives, 0) AS removed_pct,
    100 * removed / nullif((SELECT sum(mult - 1) FROM corpus), 0) AS share_of_repeats_pct
FROM texts
WHERE narrative_clean <> ''
GROUP BY ROLLUP (texts.category)
