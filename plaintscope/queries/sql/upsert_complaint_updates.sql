SELECT id AS complaint_id, update_no,
    CASE
        WHEN update_no IS NULL THEN 'kept'
        WHEN id IN (SELECT id FROM record_states WHERE phase = 'before') THEN 'updated'
        ELSE 'inserted'
    END AS action,
    date_received, date_sent, product, sub_product, issue, sub_issue, narrative, company, public_response,
    response, timely, state, zip_code, tags, submitted_via
FROM record_states
WHERE phase = 'after'
