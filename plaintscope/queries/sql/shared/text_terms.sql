-- How often each word and each pair of neighbouring words occurs in each cleaned text.
SELECT clean, term, count(*)::INTEGER AS term_count
FROM (
    SELECT clean, unnest(words || [words[i] || ' ' || words[i + 1] FOR i IN range(1, len(words))]) AS term
    FROM (
        SELECT clean, list(word ORDER BY place) AS words
        FROM (
            SELECT clean, unnest(pieces) AS word, generate_subscripts(pieces, 1) AS place
            FROM (SELECT clean, string_split(clean, ' ') AS pieces FROM cleaned_texts GROUP BY clean)
        )
        WHERE length(word) > 1 AND word NOT IN (SELECT word FROM stop_words)
        GROUP BY clean
    )
)
GROUP BY ALL
