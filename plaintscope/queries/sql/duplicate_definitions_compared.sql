SELECT year, count(*) AS narratives,
    count(*) FILTER (narrative_clean = '') AS emptied,
    count(*) FILTER (narrative_clean <> '' AND NOT is_first) AS repeats,
    count(*) FILTER (copies_in_category >= 2) AS templated_global,
    count(*) FILTER (copies_in_year >= 2 AND year IS NOT NULL) AS templated_within,
    count(*) FILTER (status = 'templated') AS templated_any_category
FROM texts
WHERE category = 'Credit reporting'
GROUP BY year
