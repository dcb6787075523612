SELECT category, year, count(*) AS narratives, count(*) FILTER (copies >= 2) AS templated,
    templated / narratives AS templated_share
FROM texts
WHERE narrative_clean <> '' AND year IS NOT NULL
GROUP BY category, year
