-- Reference result of branch_labels, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
WITH used AS (
  SELECT branch_id FROM invoices WHERE branch_id IS NOT NULL
  UNION
  SELECT branch_id FROM targets WHERE branch_id IS NOT NULL
)
SELECT branch_id, CASE branch_id WHEN 1 THEN 'MATRIZ' WHEN 3 THEN 'JOINVILLE' WHEN 4 THEN 'CRICIUMA' WHEN 5 THEN 'CHAPECO' WHEN 8 THEN 'BC' ELSE CAST(branch_id AS VARCHAR) END AS branch FROM used
