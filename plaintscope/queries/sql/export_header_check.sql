SELECT file_no, len(header)::INTEGER AS header_fields,
    len([name FOR name IN header IF NOT list_contains(map_values(expected), name)])::INTEGER AS unknown_fields,
    coalesce(array_to_string(
        list_sort([name FOR name IN map_keys(expected) IF NOT list_contains(header, expected[name])]), ','
    ), '') AS missing_columns,
    list_contains(header, 'product') AS accepted
FROM (
    SELECT *, MAP {
        'complaint_id': 'complaintid', 'date_received': 'datereceived', 'date_sent': 'datesenttocompany',
        'product': 'product', 'sub_product': 'subproduct', 'issue': 'issue', 'sub_issue': 'subissue',
        'narrative': 'consumercomplaintnarrative', 'company': 'company', 'public_response': 'companypublicresponse',
        'response': 'companyresponsetoconsumer', 'timely': 'timelyresponse?', 'state': 'state',
        'zip_code': 'zipcode', 'tags': 'tags', 'submitted_via': 'submittedvia'
    } AS expected
    FROM csv_headers
)
