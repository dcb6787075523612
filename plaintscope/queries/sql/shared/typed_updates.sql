-- Each update once, with its parsed id and date, its category, and its cleaned text if it has a narrative.
SELECT u.*, i.id, d.moment, r.category, t.clean
FROM (SELECT DISTINCT * FROM complaint_updates) u
LEFT JOIN parsed_ids i ON i.raw = u.complaint_id
LEFT JOIN parsed_dates d ON d.raw = u.date_received
LEFT JOIN cleaned_texts t ON t.raw = u.narrative
LEFT JOIN product_rules r
    ON r.product = u.product AND NOT coalesce(list_contains(r.excluded_sub_products, u.sub_product), false)
