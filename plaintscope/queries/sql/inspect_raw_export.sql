SELECT column_name, value, count(*) AS records,
    (sum(count(*)) OVER (PARTITION BY column_name))::BIGINT AS total_records,
    100 * records / total_records AS pct,
    count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM (
    SELECT 'product' AS column_name, coalesce(product, '<<MISSING>>') AS value FROM export_records
    UNION ALL SELECT 'sub_product', coalesce(sub_product, '<<MISSING>>') FROM export_records
)
GROUP BY column_name, value
