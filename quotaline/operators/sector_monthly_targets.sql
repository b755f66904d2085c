-- Reference result of sector_monthly_targets, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (as_of 2024-05-17).
WITH tgt1 AS (
  SELECT rtrim(sector) AS sector, CAST(round(sum(target), 2) AS DECIMAL(18,2)) AS target
  FROM targets
  WHERE month = DATE '2024-05-01' AND rtrim(scope) = 'SETOR'
  GROUP BY rtrim(sector)
),
tgt AS (
  SELECT DATE '2024-05-01' AS month, sector, 'EMISSAO' AS basis, target FROM tgt1
  UNION ALL
  SELECT DATE '2024-05-01' AS month, sector, 'BAIXA' AS basis, target FROM tgt1
)
SELECT month, sector, basis, target FROM tgt
