SELECT *, company IN (SELECT company FROM bureaus) AS is_bureau FROM selected_leaders
