SELECT category, year, year_month, count(*) AS complaints,
    (sum(count(*)) OVER (PARTITION BY category, year))::BIGINT AS year_total
FROM facts
WHERE year IS NOT NULL
GROUP BY category, year, year_month
