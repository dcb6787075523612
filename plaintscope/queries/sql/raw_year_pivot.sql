SELECT date_received[1:4] AS year_text,
    count(*) FILTER (category = 'Credit reporting') AS credit_reporting,
    count(*) FILTER (category = 'Debt collection') AS debt_collection,
    count(*) FILTER (category = 'Mortgage') AS mortgage,
    count(*) FILTER (category = 'Credit card') AS credit_card
FROM subset
WHERE date_received IS NOT NULL
GROUP BY ALL
