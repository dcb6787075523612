SELECT t.record_no AS narrative_record_no, f.record_no AS fact_record_no, complaint_id,
    if(t.copies_in_category >= 2, 'Templated', 'Unique') AS template_label, f.company, response, outcome3, outcome4
FROM texts t JOIN facts f USING (complaint_id, category) LEFT JOIN response_codes USING (response)
WHERE category = 'Credit reporting'
