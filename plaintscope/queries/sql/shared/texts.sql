-- One row per narrative, with the number of its copies under each definition.
SELECT f.record_no, f.complaint_id, f.category, f.date_received, f.year, c.narrative, t.clean AS narrative_clean,
    count(*) OVER (PARTITION BY t.clean) AS copies,
    count(*) OVER (PARTITION BY t.clean, f.category) AS copies_in_category,
    count(*) OVER (PARTITION BY t.clean, f.category, f.year) AS copies_in_year,
    f.record_no = min(f.record_no) OVER (PARTITION BY t.clean) AS is_first,
    CASE WHEN t.clean = '' THEN 'empty_after_cleaning' WHEN copies >= 2 THEN 'templated' ELSE 'unique' END AS status
FROM facts f JOIN complaints c USING (record_no) JOIN cleaned_texts t ON t.raw = c.narrative
