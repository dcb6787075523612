SELECT * EXCLUDE (place) FROM export_records
