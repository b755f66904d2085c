-- Reference result of branch_expected_pace, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (as_of 2024-05-17).
WITH btgt AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CAST(sum(target) AS DECIMAL(18,2)) AS target
  FROM targets
  WHERE month = DATE '2024-05-01' AND rtrim(scope) = 'FILIAL' AND branch_id IS NOT NULL
  GROUP BY branch_id
),
spine AS (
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
SELECT t.month, t.branch_id,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND w.total_days <> 0 THEN CAST(t.target AS DOUBLE) / w.total_days END AS daily_target,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND w.total_days <> 0 THEN CAST(t.target AS DOUBLE) / w.total_days * w.elapsed_days END AS target_to_date,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND w.total_days <> 0 THEN CAST(w.elapsed_days AS DOUBLE) / w.total_days END AS expected_pace
FROM btgt t JOIN wd w ON t.month = w.month
