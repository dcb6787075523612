SELECT date_received AS date_text, min(record_no) AS first_record_no, count(*) AS occurrences
FROM subset LEFT JOIN parsed_dates ON raw = date_received
WHERE date_received IS NOT NULL AND moment IS NULL
GROUP BY date_received
ORDER BY first_record_no
LIMIT 10
