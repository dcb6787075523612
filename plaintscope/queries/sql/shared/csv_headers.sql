SELECT file_no, [lower(regexp_replace(name, '[ _-]', '', 'g')) FOR name IN coalesce(fields, [])] AS header
FROM export_files LEFT JOIN (SELECT * FROM csv_rows WHERE place = 0) USING (file_no)
