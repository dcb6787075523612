SELECT kind, record_no, category,
    if(kind = 'emptied', narrative, replace(narrative, chr(10), ' '))[1:width] AS original_preview,
    narrative_clean[1:width] AS clean_preview
FROM (
    SELECT 'both_masks' AS kind, 300 AS width, * FROM texts
    WHERE contains(narrative, '{$') AND contains(narrative, 'XXXX')
    UNION ALL
    SELECT 'emptied', 200, * FROM texts WHERE narrative_clean = ''
    UNION ALL
    SELECT 'money', 280, * FROM texts
    WHERE contains(narrative_clean, 'moneyamt')
        OR NOT EXISTS (SELECT 1 FROM texts WHERE contains(narrative_clean, 'moneyamt'))
)
QUALIFY row_number() OVER (PARTITION BY kind ORDER BY record_no) <= 3
