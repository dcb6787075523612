SELECT record_no, complaint_id, templated_status FROM flagged_facts
