SELECT * FROM template_years
