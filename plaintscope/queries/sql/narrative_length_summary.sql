SELECT coalesce(category, 'TOTAL') AS category, count(*) AS narratives,
    avg(narrative_length) AS mean_length, stddev_samp(narrative_length) AS std_length,
    min(narrative_length) AS min_length,
    quantile_cont(narrative_length, 0.25) AS p25,
    quantile_cont(narrative_length, 0.5) AS p50,
    quantile_cont(narrative_length, 0.75) AS p75,
    max(narrative_length) AS max_length
FROM facts
WHERE has_narrative
GROUP BY ROLLUP (facts.category)
