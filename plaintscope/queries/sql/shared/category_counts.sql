SELECT category, count(record_no) AS complaints,
    100 * count(record_no) / nullif((SELECT count(*) FROM facts), 0) AS pct
FROM (SELECT DISTINCT category FROM product_rules) LEFT JOIN facts USING (category)
GROUP BY category
