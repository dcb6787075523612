SELECT * FROM timeliness
