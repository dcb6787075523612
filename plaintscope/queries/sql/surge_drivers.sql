SELECT *, complaints_after / nullif(complaints_before, 0) AS growth,
    difference / nullif(sum(difference) OVER (PARTITION BY category, dimension), 0) AS share_of_difference
FROM (
    SELECT category, dimension, coalesce(item, '<<MISSING>>') AS value,
        count(*) FILTER (year = 2022) AS complaints_before,
        count(*) FILTER (year = 2025) AS complaints_after,
        complaints_after - complaints_before AS difference
    FROM (
        SELECT category, year,
            unnest(['company', 'issue', 'state', 'submitted_via', 'templated_status']) AS dimension,
            unnest([company, issue, state, submitted_via, templated_status]) AS item
        FROM flagged_facts
        WHERE year IN (2022, 2025)
    )
    GROUP BY category, dimension, value
)
