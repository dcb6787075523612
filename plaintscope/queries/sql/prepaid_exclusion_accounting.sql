SELECT count(*) AS card_rows,
    count(*) - count(*) FILTER (list_contains(excluded_sub_products, sub_product)) AS kept,
    card_rows - kept AS dropped
FROM complaints JOIN product_rules USING (product)
WHERE category = 'Credit card'
