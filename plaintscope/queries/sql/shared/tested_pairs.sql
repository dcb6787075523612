-- The two values that each tested complaint contributes to each table.
SELECT * FROM (
    SELECT 'category' AS test, '' AS part, category AS level, outcome3 AS outcome
    FROM facts JOIN response_codes USING (response)
    UNION ALL
    SELECT 'bureau', '', bureau, outcome3
    FROM facts JOIN response_codes USING (response) JOIN bureaus USING (company)
    WHERE category = 'Credit reporting'
    UNION ALL
    SELECT 'top_company', '', coalesce(company IN (
        SELECT company FROM facts WHERE company IS NOT NULL GROUP BY company ORDER BY count(*) DESC, company LIMIT 10
    ), false)::VARCHAR, outcome3
    FROM facts JOIN response_codes USING (response)
    UNION ALL SELECT 'templated', 'outcome3', template_label, outcome3 FROM matched_outcomes
    UNION ALL SELECT 'templated', 'outcome4', template_label, outcome4 FROM matched_outcomes
    UNION ALL SELECT 'company', company, template_label, outcome3 FROM matched_outcomes
)
WHERE part IS NOT NULL AND outcome IS NOT NULL
