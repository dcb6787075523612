SELECT complaint_id, record_no, category, date_received, company, response, has_narrative,
    count(*) OVER (PARTITION BY complaint_id) AS copies
FROM facts
WHERE complaint_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY record_no) = 1
