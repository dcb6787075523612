SELECT update_no, coalesce(term, '') AS term, coalesce(term_count, 0) AS term_count, coalesce(weight, 0) AS weight
FROM typed_updates LEFT JOIN text_weights USING (clean)
WHERE category IS NOT NULL AND clean <> ''
