SELECT id AS complaint_id,
    coalesce(max(status) FILTER (phase = 'before'), 'absent') AS status_before,
    max(status) FILTER (phase = 'after') AS status_after,
    count(update_no) > 0 AS was_updated
FROM (
    SELECT phase, id, update_no, CASE
        WHEN category IS NULL THEN 'absent'
        WHEN clean IS NULL THEN 'no_narrative'
        WHEN clean = '' THEN 'empty_after_cleaning'
        WHEN count(category) OVER (PARTITION BY phase, clean) >= 2 THEN 'templated'
        ELSE 'unique'
    END AS status
    FROM record_states s
    LEFT JOIN cleaned_texts t ON t.raw = s.narrative
    LEFT JOIN product_rules r
        ON r.product = s.product AND NOT coalesce(list_contains(r.excluded_sub_products, s.sub_product), false)
)
GROUP BY id
HAVING status_before <> status_after
