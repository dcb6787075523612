SELECT file_no, category, count(*) AS records, count(*) FILTER (has_narrative) AS with_narrative
FROM export_subset
GROUP BY ALL
