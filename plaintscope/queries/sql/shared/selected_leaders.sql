SELECT selection, (row_number() OVER (PARTITION BY selection ORDER BY count(*) DESC, company))::INTEGER AS position,
    company, count(*) AS complaints
FROM selected_facts
WHERE company IS NOT NULL
GROUP BY selection, company
QUALIFY position <= 15
