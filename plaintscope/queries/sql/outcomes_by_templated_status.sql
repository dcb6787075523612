SELECT category, templated_status, coalesce(outcome3, 'Other / in progress') AS relief_group, count(*) AS complaints,
    count(*) / sum(count(*)) OVER (PARTITION BY category, templated_status) AS share
FROM flagged_facts LEFT JOIN response_codes USING (response)
WHERE response IS NOT NULL
GROUP BY category, templated_status, relief_group
