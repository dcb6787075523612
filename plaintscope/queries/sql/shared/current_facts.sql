-- The current record of each id that is under study, with its parsed date and its cleaned text.
SELECT s.id, r.category, d.moment, s.company, s.response, t.clean, count(*) OVER (PARTITION BY t.clean) AS copies
FROM record_states s
JOIN product_rules r
    ON r.product = s.product AND NOT coalesce(list_contains(r.excluded_sub_products, s.sub_product), false)
LEFT JOIN parsed_dates d ON d.raw = s.date_received
LEFT JOIN cleaned_texts t ON t.raw = s.narrative
WHERE s.phase = 'after'
