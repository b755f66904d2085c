-- Reference result of ytd_targets, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (2023-01-01 to 2023-10-01).
SELECT rtrim(sector) AS sector, CAST(sum(target) AS DECIMAL(18,2)) AS target
FROM targets
WHERE month BETWEEN DATE '2023-01-01' AND DATE '2023-10-01' AND rtrim(scope) = 'SETOR'
GROUP BY rtrim(sector)
