SELECT record_no, complaint_id, category, year, status FROM texts
