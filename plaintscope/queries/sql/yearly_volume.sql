SELECT year,
    nullif(count(*) FILTER (category = 'Credit reporting'), 0) AS credit_reporting,
    nullif(count(*) FILTER (category = 'Debt collection'), 0) AS debt_collection,
    nullif(count(*) FILTER (category = 'Mortgage'), 0) AS mortgage,
    nullif(count(*) FILTER (category = 'Credit card'), 0) AS credit_card
FROM facts
WHERE year IS NOT NULL
GROUP BY year
