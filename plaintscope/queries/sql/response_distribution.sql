SELECT coalesce(response, '(missing)') AS response, count(*) AS complaints FROM facts GROUP BY 1
