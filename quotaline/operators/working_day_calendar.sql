-- Reference result of working_day_calendar, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (2023-01 to 2024-12).
WITH days AS (
  SELECT CAST(unnest(generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY)) AS DATE) AS day
)
SELECT CAST(date_trunc('month', day) AS DATE) AS month,
       CAST(count(*) AS INTEGER) AS calendar_days,
       CAST(count(*) FILTER (WHERE isodow(day) <= 5) AS INTEGER) AS weekdays,
       CAST(count(*) FILTER (WHERE isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays)) AS INTEGER) AS total_days
FROM days
GROUP BY 1
