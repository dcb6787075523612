-- The one record of each id in the state 'before' and the state 'after' the updates.
SELECT * FROM (
    SELECT unnest(['before', 'after']) AS phase, i.id, c.* FROM complaints c JOIN parsed_ids i ON i.raw = c.complaint_id
    UNION ALL BY NAME
    SELECT 'after' AS phase, i.id, u.* FROM complaint_updates u JOIN parsed_ids i ON i.raw = u.complaint_id
)
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY phase, id ORDER BY update_no DESC NULLS LAST, record_no) = 1
