SELECT category, year_month, count(*) AS complaints, count(*) FILTER (has_narrative) AS with_narrative,
    count(*) FILTER (timely = 'Yes') AS timely_yes
FROM facts
WHERE year_month IS NOT NULL
GROUP BY ALL
