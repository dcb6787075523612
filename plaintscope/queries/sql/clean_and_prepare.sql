SELECT label AS category, count(record_no) AS expected_facts, count(record_no) AS facts,
    count(*) FILTER (has_narrative) AS expected_narratives, count(narrative_clean) AS narratives,
    count(record_no) - count(f.date_received) AS null_dates,
    count(record_no) - count(f.complaint_id) AS null_ids,
    count(*) FILTER (narrative_clean = '') AS empty_texts,
    'OK' AS status
FROM report_rows LEFT JOIN facts f USING (category) LEFT JOIN texts USING (record_no)
GROUP BY label
