SELECT selection, view_name, category, item, count(*) AS complaints
FROM (
    SELECT selection, category, unnest(['category', 'year', 'month']) AS view_name,
        unnest(['ALL', year::VARCHAR, year_month]) AS item
    FROM selected_facts
)
GROUP BY ALL
UNION ALL
SELECT selection, 'company', 'ALL', company, complaints FROM selected_leaders
