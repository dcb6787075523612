SELECT record_no, complaint_id, category, copies, copies_in_category FROM texts WHERE narrative_clean <> ''
