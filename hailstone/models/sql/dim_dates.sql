SELECT d::DATE AS date_day, year(d) AS year, month(d) AS month_of_year, strftime(d, '%B') AS month_name,
       day(d) AS day_of_month, strftime(d, '%A') AS day_name, isodow(d) AS iso_day_of_week,
       isodow(d) > 5 AS is_weekend
FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2027-01-01', INTERVAL 1 DAY) days(d)
