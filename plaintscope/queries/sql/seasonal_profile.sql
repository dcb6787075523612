SELECT category, year_month[6:7]::INTEGER AS month, count(*)::INTEGER AS years,
    100 * avg(complaints / year_total) AS mean_pct
FROM month_counts
WHERE year BETWEEN 2012 AND 2025
GROUP BY category, month
