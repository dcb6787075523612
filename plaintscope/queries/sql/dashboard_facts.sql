SELECT complaint_id, category, year, year_month, company, response, timely, has_narrative FROM facts
