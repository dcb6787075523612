SELECT category, (year_month || '-01')::DATE AS month, complaints, ln(complaints) AS log_complaints
FROM month_counts
WHERE year >= 2013
