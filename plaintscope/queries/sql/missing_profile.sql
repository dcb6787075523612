SELECT column_name, record_no - filled AS missing, 100 * missing / nullif(record_no, 0) AS missing_pct
FROM (SELECT count(COLUMNS(* EXCLUDE (has_narrative, narrative_length))) FROM facts)
UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (record_no))))
