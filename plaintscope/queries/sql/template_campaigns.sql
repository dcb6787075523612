SELECT min(record_no) AS first_record_no, narrative_clean, count(*) AS copies,
    count(DISTINCT complaint_id) AS complaint_ids,
    count(DISTINCT company) AS companies,
    count(DISTINCT state) AS states,
    first(company ORDER BY of_company DESC, company) AS top_company,
    min(year_month) AS first_month,
    max(year_month) AS last_month,
    first(year_month ORDER BY of_month DESC, year_month) AS peak_month,
    max(of_month) AS peak_copies,
    count(*) FILTER (outcome3 <> 'No relief') / nullif(count(outcome3), 0) AS relief_rate
FROM (
    SELECT f.*, t.narrative_clean, c.outcome3,
        count(f.company) OVER (PARTITION BY t.narrative_clean, f.company) AS of_company,
        count(f.year_month) OVER (PARTITION BY t.narrative_clean, f.year_month) AS of_month
    FROM texts t JOIN facts f USING (record_no) LEFT JOIN response_codes c USING (response)
    WHERE t.status = 'templated'
)
GROUP BY narrative_clean
