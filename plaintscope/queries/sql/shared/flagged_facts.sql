SELECT f.*, coalesce(t.status, if(f.has_narrative, 'narrative_unmatched', 'no_narrative')) AS templated_status
FROM facts f
LEFT JOIN (SELECT complaint_id, arg_min(status, record_no) AS status FROM texts GROUP BY ALL) t USING (complaint_id)
