SELECT label AS category, count(timely) AS answered,
    100 * count(*) FILTER (timely = 'Yes') / nullif(answered, 0) AS timely_pct,
    100 * count(*) FILTER (timely = 'No') / nullif(answered, 0) AS untimely_pct
FROM report_rows LEFT JOIN facts USING (category)
GROUP BY label
