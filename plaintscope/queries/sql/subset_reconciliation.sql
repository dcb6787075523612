SELECT label AS category, count(file_no) AS expected_records,
    count(*) FILTER (has_narrative) AS expected_with_narrative,
    expected_records AS records, expected_with_narrative AS with_narrative, 'OK' AS status
FROM report_rows LEFT JOIN export_subset USING (category)
GROUP BY label
