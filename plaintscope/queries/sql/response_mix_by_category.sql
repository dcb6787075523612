SELECT category, listed AS response, count(*) FILTER (f.response = listed) AS complaints,
    100 * complaints / count(*) AS pct
FROM (SELECT *, unnest((SELECT list(response) FROM listed_responses)) AS listed FROM facts) f
WHERE f.response IS NOT NULL
GROUP BY category, listed
