SELECT file_no,
    greatest(len(string_split(csv_text, chr(10))) - ends_with(csv_text, chr(10))::INTEGER - 1, 0) AS data_lines,
    (SELECT count(*) FROM csv_rows r WHERE r.file_no = f.file_no AND place > 0) AS records,
    data_lines - (SELECT count(*) FROM csv_rows r WHERE r.file_no = f.file_no AND place > 0) AS extra_lines
FROM export_files f
