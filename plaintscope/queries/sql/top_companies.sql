SELECT (row_number() OVER (ORDER BY count(*) DESC, company))::INTEGER AS position, company, count(*) AS complaints,
    company IN (SELECT company FROM bureaus) AS is_bureau
FROM facts
WHERE company IS NOT NULL
GROUP BY company
QUALIFY position <= 15
