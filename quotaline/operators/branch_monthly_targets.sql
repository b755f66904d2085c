-- Reference result of branch_monthly_targets, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (as_of 2024-05-17).
WITH btgt AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CAST(sum(target) AS DECIMAL(18,2)) AS target
  FROM targets
  WHERE month = DATE '2024-05-01' AND rtrim(scope) = 'FILIAL' AND branch_id IS NOT NULL
  GROUP BY branch_id
)
SELECT month, branch_id, target FROM btgt
