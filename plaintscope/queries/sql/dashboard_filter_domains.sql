SELECT company, count(*) AS complaints, row_number() OVER (ORDER BY count(*) DESC, company) AS position,
    (SELECT min(year) FROM facts) AS first_year, (SELECT max(year) FROM facts) AS last_year
FROM facts
WHERE company IS NOT NULL
GROUP BY company
