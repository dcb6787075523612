-- The complaints under study, still as text.
SELECT c.*, r.category
FROM complaints c JOIN product_rules r USING (product)
WHERE c.sub_product IS NULL OR NOT list_contains(r.excluded_sub_products, c.sub_product)
