-- Reference result of month_day_spine, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (as_of 2024-05-17).
WITH spine AS (
  SELECT CAST(unnest(generate_series(DATE '2024-05-01', DATE '2024-05-31', INTERVAL 1 DAY)) AS DATE) AS day
),
flags AS (
  SELECT day, dayofweek(day) + 1 AS weekday,
         day IN (SELECT day FROM holidays) AS is_holiday,
         isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays) AS is_working,
         day <= DATE '2024-05-16' AS elapsed
  FROM spine
),
wd AS (
  SELECT DATE '2024-05-01' AS month,
         CAST(count(*) FILTER (WHERE is_working) AS INTEGER) AS total_days,
         CAST(count(*) FILTER (WHERE is_working AND elapsed) AS INTEGER) AS elapsed_days
  FROM flags
)
SELECT day, CAST(weekday AS INTEGER) AS weekday, is_holiday, is_working, elapsed FROM flags
