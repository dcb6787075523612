SELECT label AS category, count(record_no) AS facts, count(outcome3) AS tested,
    count(record_no) - count(response) AS no_response, count(response) - count(outcome3) AS open_or_unclear
FROM report_rows LEFT JOIN facts USING (category) LEFT JOIN response_codes USING (response)
GROUP BY label
