SELECT record_no, coalesce(term, '') AS term, coalesce(term_count, 0) AS term_count, coalesce(weight, 0) AS weight
FROM corpus LEFT JOIN text_weights ON clean = narrative_clean
