SELECT column_name, coalesce(raw, '<<MISSING>>') AS value, count(*) AS n,
    100 * count(*) / (SELECT count(*) FROM facts) AS pct,
    count(*) OVER (PARTITION BY column_name) AS distinct_values
FROM (SELECT * FROM facts LEFT JOIN response_codes USING (response))
UNPIVOT INCLUDE NULLS (raw FOR column_name IN (
    category, product, sub_product, issue, sub_issue, state, zip_code, tags, submitted_via, company,
    public_response, response, timely, outcome3
))
GROUP BY column_name, value
