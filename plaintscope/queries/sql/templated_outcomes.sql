SELECT * FROM matched_outcomes
