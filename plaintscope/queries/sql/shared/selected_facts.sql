SELECT 'all' AS selection, * FROM facts WHERE year IS NOT NULL
UNION ALL
SELECT 'recent', * FROM facts WHERE category IN ('Debt collection', 'Credit card') AND year BETWEEN 2020 AND 2025
UNION ALL
SELECT 'bureaus', * FROM facts WHERE company IN (SELECT company FROM bureaus) AND year BETWEEN 2015 AND 2026
