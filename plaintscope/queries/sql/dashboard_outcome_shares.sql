SELECT selection, outcome_view, category, outcome, count(*) AS complaints,
    count(*) / sum(count(*)) OVER (PARTITION BY selection, outcome_view, category) AS share
FROM (
    SELECT selection, category, unnest(['raw', 'relief']) AS outcome_view,
        unnest([response, coalesce(outcome3, 'Other / in progress')]) AS outcome
    FROM selected_facts LEFT JOIN response_codes USING (response)
    WHERE response IS NOT NULL
)
GROUP BY selection, outcome_view, category, outcome
