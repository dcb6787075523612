SELECT record_no, complaint_id, year, copies_in_category >= 2 AS templated_global,
    if(year IS NULL, NULL, copies_in_year >= 2) AS templated_within
FROM texts
WHERE category = 'Credit reporting'
