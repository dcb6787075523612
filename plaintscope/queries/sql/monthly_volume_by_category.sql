SELECT year_month,
    max(complaints) FILTER (category = 'Credit reporting') AS credit_reporting,
    max(complaints) FILTER (category = 'Debt collection') AS debt_collection,
    max(complaints) FILTER (category = 'Mortgage') AS mortgage,
    max(complaints) FILTER (category = 'Credit card') AS credit_card
FROM month_counts
GROUP BY year_month
