SELECT file_no, place,
    cells[list_position(header, 'complaintid')] AS complaint_id,
    cells[list_position(header, 'datereceived')] AS date_received,
    cells[list_position(header, 'datesenttocompany')] AS date_sent,
    cells[list_position(header, 'product')] AS product,
    cells[list_position(header, 'subproduct')] AS sub_product,
    cells[list_position(header, 'issue')] AS issue,
    cells[list_position(header, 'subissue')] AS sub_issue,
    cells[list_position(header, 'consumercomplaintnarrative')] AS narrative,
    cells[list_position(header, 'company')] AS company,
    cells[list_position(header, 'companypublicresponse')] AS public_response,
    cells[list_position(header, 'companyresponsetoconsumer')] AS response,
    cells[list_position(header, 'timelyresponse?')] AS timely,
    cells[list_position(header, 'state')] AS state,
    cells[list_position(header, 'zipcode')] AS zip_code,
    cells[list_position(header, 'tags')] AS tags,
    cells[list_position(header, 'submittedvia')] AS submitted_via
FROM (
    SELECT *, [
        if(field IN (
            '', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
            '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'
        ), NULL, field) FOR field IN fields
    ] AS cells
    FROM csv_rows JOIN csv_headers USING (file_no)
    WHERE place > 0 AND list_contains(header, 'product') AND len(fields) <= len(header)
)
