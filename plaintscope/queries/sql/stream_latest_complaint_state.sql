SELECT id AS complaint_id, count(*) OVER complaint AS versions, update_no, published_at, company, response,
    clean IS NOT NULL AS has_narrative,
    min(published_at) FILTER (clean IS NOT NULL) OVER complaint AS narrative_first_at
FROM typed_updates
WHERE id IS NOT NULL
WINDOW complaint AS (PARTITION BY id)
QUALIFY update_no = max(update_no) OVER complaint
