SELECT date_column, label AS category, count(record_no) AS facts, count(record_no) - count(raw) AS blank,
    count(raw) - count(moment) AS unparseable, blank + unparseable AS null_after_parse, count(moment) AS usable
FROM (SELECT *, unnest(['date_received', 'date_sent']) AS date_column FROM report_rows)
LEFT JOIN (
    SELECT * FROM subset UNPIVOT INCLUDE NULLS (raw FOR date_column IN (date_received, date_sent))
) USING (category, date_column)
LEFT JOIN parsed_dates USING (raw)
GROUP BY date_column, label
HAVING label = 'TOTAL' OR count(record_no) > 0
