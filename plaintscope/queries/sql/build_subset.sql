SELECT * EXCLUDE (file_no, place, has_narrative) FROM export_subset
