SELECT category, year, coalesce(parsed, 0) AS parsed_count, coalesce(written, 0) AS text_count,
    parsed_count - text_count AS difference, difference = 0 AS matches
FROM (SELECT category, year, count(*) AS parsed FROM facts WHERE year IS NOT NULL GROUP BY ALL)
FULL JOIN (
    SELECT category, TRY_CAST(date_received[1:4] AS BIGINT) AS year, count(*) AS written
    FROM subset
    WHERE regexp_matches(date_received, '^\d{4}')
    GROUP BY ALL
) USING (category, year)
