SELECT file_no, place AS record_in_file,
    CASE
        WHEN list_contains(header, 'product') THEN 'record has more fields than its header'
        ELSE 'file has no Product column'
    END AS reason,
    len(r.fields)::INTEGER AS fields
FROM csv_rows r JOIN csv_headers USING (file_no)
WHERE place > 0 AND (NOT list_contains(header, 'product') OR len(r.fields) > len(header))
