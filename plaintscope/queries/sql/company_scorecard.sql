SELECT company, bureau, count(*) AS complaints,
    count(*) FILTER (status IN ('templated', 'unique')) AS narratives,
    count(*) FILTER (status = 'templated') AS templated,
    templated / nullif(narratives, 0) AS templated_share,
    count(*) FILTER (outcome3 <> 'No relief') / nullif(count(outcome3), 0) AS relief_rate,
    count(*) FILTER (timely = 'Yes') / count(*) AS timely_rate
FROM facts
LEFT JOIN texts USING (record_no)
LEFT JOIN response_codes USING (response)
LEFT JOIN bureaus USING (company)
WHERE company IS NOT NULL
GROUP BY company, bureau
