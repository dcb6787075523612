SELECT term, (row_number() OVER (ORDER BY term) - 1)::INTEGER AS term_index, doc_count, total_count,
    ln((1 + (SELECT count(*) FROM corpus)) / (1 + doc_count)) + 1 AS idf
FROM (
    SELECT term, count(*) AS doc_count, sum(term_count)::BIGINT AS total_count
    FROM corpus JOIN text_terms ON clean = narrative_clean
    GROUP BY term
    HAVING doc_count BETWEEN 5 AND 0.9 * (SELECT count(*) FROM corpus)
    ORDER BY total_count DESC, term
    LIMIT 50000
)
