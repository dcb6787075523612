SELECT e.*, r.category, coalesce(regexp_matches(narrative, '[^\pZ\x09-\x0d\x1c-\x1f\x85]'), false) AS has_narrative
FROM export_records e JOIN product_rules r USING (product)
WHERE e.sub_product IS NULL OR NOT list_contains(r.excluded_sub_products, e.sub_product)
