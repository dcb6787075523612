-- Every date text of an accepted shape, with its time in UTC.
SELECT raw,
    try_strptime(replace(part.day, '-', '') || coalesce(nullif(part.minute, ''), '00:00'), '%Y%m%d%H:%M')
        + to_seconds(coalesce(TRY_CAST(part.second AS INTEGER), 0))
        + to_microseconds(rpad(part.fraction, 6, '0')::BIGINT)
        - to_minutes(coalesce(
            TRY_CAST(part.zone[1:3] AS INTEGER) * 60 + TRY_CAST(part.zone[1] || part.zone[5:6] AS INTEGER), 0
        )) AS moment
FROM (
    SELECT raw, regexp_extract(
        raw,
        '^(\d{8}$|\d{4}-\d\d-\d\d)(?:[T ](\d\d:\d\d)(?::([0-5]\d)(?:\.(\d+))?)?(?:Z|([+-][0-2]\d:[0-5]\d))?)?$',
        ['day', 'minute', 'second', 'fraction', 'zone']
    ) AS part
    FROM (
        SELECT date_received AS raw FROM complaints
        UNION SELECT date_sent FROM complaints
        UNION SELECT date_received FROM complaint_updates
    )
)
WHERE part.day[1:4] BETWEEN '1678' AND '2261'
