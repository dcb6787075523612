-- Every id text that is a whole 64-bit number.
SELECT raw, TRY_CAST(number AS BIGINT) AS id
FROM (
    SELECT raw, TRY_CAST(trim(raw, ' ') AS DECIMAL(38, 18)) AS number
    FROM (SELECT complaint_id AS raw FROM complaints UNION SELECT complaint_id FROM complaint_updates)
    WHERE regexp_full_match(raw, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
)
WHERE number = floor(number)
