SELECT label AS category, count(file_no) AS records, count(*) FILTER (has_narrative) AS with_narrative,
    coalesce(100 * with_narrative / nullif(records, 0), 0) AS narrative_pct
FROM report_rows LEFT JOIN export_subset USING (category)
GROUP BY label
