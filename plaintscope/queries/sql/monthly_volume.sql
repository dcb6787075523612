SELECT category, year_month, complaints, year_total, complaints / year_total AS share_of_year FROM month_counts
