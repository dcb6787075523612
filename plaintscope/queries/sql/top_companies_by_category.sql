SELECT category, (row_number() OVER (PARTITION BY category ORDER BY count(*) DESC, company))::INTEGER AS position,
    company, count(*) AS complaints
FROM facts
WHERE company IS NOT NULL
GROUP BY category, company
QUALIFY position <= 5
