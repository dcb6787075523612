SELECT record_no, complaint_id, category, narrative_clean, copies AS mult
FROM texts
WHERE is_first AND narrative_clean <> ''
