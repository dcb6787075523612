SELECT clean, term, term_count, raw_weight / sqrt(sum(raw_weight ^ 2) OVER (PARTITION BY clean)) AS weight
FROM (SELECT *, (1 + ln(term_count)) * idf AS raw_weight FROM text_terms JOIN vocabulary USING (term))
