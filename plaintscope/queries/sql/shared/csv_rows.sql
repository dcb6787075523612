-- Every record of every archived file as a list of fields; the header has place 0.
SELECT file_no, place, [
    if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
    FOR field IN regexp_extract_all(',' || record, ',((?:"[^"]*")+|[^,]*)', 1)
] AS fields
FROM (
    SELECT file_no, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS place
    FROM (
        SELECT file_no, regexp_extract_all(ltrim(csv_text, chr(65279)), '(?:"[^"]*"|[^"\r\n])+') AS records
        FROM export_files
    )
)
