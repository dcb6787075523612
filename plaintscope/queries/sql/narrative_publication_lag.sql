SELECT category, strftime(moment, '%Y-%m') AS year_month, count(*) AS complaints,
    count(*) FILTER (exported) AS at_export,
    count(days) AS published_later,
    count(clean) AS with_narrative,
    median(days)::DOUBLE AS median_lag_days,
    max(days)::INTEGER AS max_lag_days
FROM (
    SELECT f.*, e.id IS NOT NULL AS exported, if(e.id IS NULL, u.published::DATE - f.moment::DATE, NULL) AS days
    FROM current_facts f
    LEFT JOIN (
        SELECT id FROM record_states s JOIN cleaned_texts t ON t.raw = s.narrative WHERE phase = 'before'
    ) e ON e.id = f.id
    LEFT JOIN (
        SELECT id, min(published_at) AS published FROM typed_updates WHERE clean IS NOT NULL GROUP BY id
    ) u ON u.id = f.id
    WHERE f.moment IS NOT NULL
)
GROUP BY ALL
