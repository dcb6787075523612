SELECT selection, category, count(*) AS complaints, count(*) FILTER (timely = 'Yes') AS timely_yes,
    timely_yes / count(*) AS timely_rate
FROM selected_facts
GROUP BY selection, category
