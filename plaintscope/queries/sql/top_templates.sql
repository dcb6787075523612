SELECT (row_number() OVER (ORDER BY count(*) DESC, narrative_clean))::INTEGER AS position, count(*) AS copies,
    narrative_clean[1:300] || if(length(narrative_clean) > 300, ' ...', '') AS preview
FROM texts
WHERE category = 'Credit reporting' AND narrative_clean <> ''
GROUP BY narrative_clean
QUALIFY position <= 4
