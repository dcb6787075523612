SELECT t.year, t.category, f.company, t.status = 'templated' AS is_templated, count(*) AS n
FROM texts t LEFT JOIN facts f USING (complaint_id)
WHERE t.narrative_clean <> ''
GROUP BY ALL
