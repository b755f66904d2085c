-- Reference result of date_functions, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
WITH days AS (SELECT DISTINCT issued_on AS day FROM order_headers)
SELECT day,
       CAST(date_trunc('month', day) AS DATE) AS month_start,
       last_day(day) AS month_end,
       CAST(date_trunc('year', day) AS DATE) AS year_start,
       CAST(day - INTERVAL 1 DAY AS DATE) AS yesterday,
       CAST(day - INTERVAL 12 MONTH AS DATE) AS prior_year_day,
       CAST(dayofweek(day) + 1 AS INTEGER) AS weekday,
       CAST(year(day) AS INTEGER) AS year,
       CAST(month(day) AS INTEGER) AS month,
       CAST(dayofmonth(day) AS INTEGER) AS day_of_month,
       CAST(dayofmonth(last_day(day)) AS INTEGER) AS days_in_month,
       strftime(day, '%Y.%m.') || CAST(dayofmonth(day) AS VARCHAR) AS dotted,
       strftime(day, '%Y-%m-%d') AS iso,
       day AS parsed
FROM days
