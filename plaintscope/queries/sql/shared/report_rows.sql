-- The rows of a report per category, each with the categories that it covers.
SELECT category AS label, category FROM product_rules UNION SELECT 'TOTAL', category FROM product_rules
