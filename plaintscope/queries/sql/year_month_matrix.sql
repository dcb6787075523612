SELECT *
FROM range(2012, 2027) wanted (year)
LEFT JOIN (
    PIVOT (
        SELECT year, 'm' || year_month[6:7] AS month, complaints FROM month_counts WHERE category = 'Credit reporting'
    )
    ON month IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12')
    USING max(complaints)
) USING (year)
