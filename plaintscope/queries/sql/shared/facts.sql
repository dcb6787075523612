SELECT record_no, i.id AS complaint_id, received.moment AS date_received, sent.moment AS date_sent,
    product, sub_product, issue, sub_issue, company, public_response, response, timely, state, zip_code,
    tags, submitted_via, category,
    year(received.moment) AS year,
    strftime(received.moment, '%Y-%m') AS year_month,
    t.raw IS NOT NULL AS has_narrative,
    coalesce(length(narrative), 0)::INTEGER AS narrative_length
FROM subset s
LEFT JOIN parsed_ids i ON i.raw = s.complaint_id
LEFT JOIN parsed_dates received ON received.raw = s.date_received
LEFT JOIN parsed_dates sent ON sent.raw = s.date_sent
LEFT JOIN cleaned_texts t ON t.raw = s.narrative
