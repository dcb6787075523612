SELECT table_name, count(record_no) AS row_count, count(record_no) - count(raw) AS blank_ids,
    count(*) FILTER (regexp_full_match(raw, '\d+')) = row_count AS all_digits,
    count(record_no) - count(id) AS null_ids, count(DISTINCT id) AS distinct_ids,
    count(id) - distinct_ids AS surplus_copies, surplus_copies = 0 AND null_ids <= 1 AS is_unique
FROM (VALUES ('facts'), ('narratives')) wanted (table_name)
LEFT JOIN (
    SELECT record_no, has_narrative, c.complaint_id AS raw, f.complaint_id AS id
    FROM facts f JOIN complaints c USING (record_no)
) ON table_name = 'facts' OR has_narrative
GROUP BY table_name
