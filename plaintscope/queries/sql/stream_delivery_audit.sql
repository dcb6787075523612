SELECT published_at::DATE AS delivery_day, count(*) AS updates, count(category) AS in_scope,
    count(category) FILTER (id IS NULL) AS null_ids,
    count(category) FILTER (moment IS NULL) AS null_dates,
    count(category) FILTER (clean IS NOT NULL) AS with_narrative,
    count(category) FILTER (clean = '') AS emptied
FROM typed_updates
GROUP BY delivery_day
