SELECT year, count(*) AS narratives,
    count(*) FILTER (copies_in_category >= 2) AS templated_global,
    count(*) FILTER (copies_in_year >= 2) AS templated_within,
    narratives - templated_within AS distinct_narratives,
    100 * templated_global / narratives AS global_pct,
    100 * templated_within / narratives AS within_pct
FROM texts
WHERE category = 'Credit reporting' AND year BETWEEN 2015 AND 2025
GROUP BY year
