SELECT record_no, complaint_id, category, date_received, narrative, narrative_clean FROM texts
