-- Reference result of branch_attainment, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (as_of 2024-05-17).
WITH inv AS (
  SELECT branch_id, invoice_id, customer_id, issued_on, finance_flag
  FROM invoices
  WHERE rtrim(status) = 'N' AND issued_on BETWEEN DATE '2024-05-01' AND DATE '2024-05-16' AND branch_id <> 1
),
pl AS (
  SELECT l.*, i.customer_id, i.issued_on, i.finance_flag AS invoice_flag
  FROM invoice_lines l
  JOIN inv i ON l.branch_id = i.branch_id AND l.invoice_id = i.invoice_id
  WHERE (rtrim(l.line_flag) = 'N' OR (rtrim(l.line_flag) = 'S' AND i.finance_flag IS NOT NULL))
    AND rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR'))
),
grp AS (
  SELECT branch_id, invoice_id, rtrim(fiscal_code) AS fiscal_code, customer_id, issued_on AS day,
         book_value, pis, icms, cofins,
         count(*) AS lines,
         CAST(round(sum(unit_price * quantity), 2) AS DECIMAL(18,2)) AS sales,
         CAST(round(sum(freight), 2) AS DECIMAL(18,2)) AS freight,
         CAST(round(sum(icms), 2) AS DECIMAL(18,2)) AS icms_total,
         CAST(round(sum(pis), 2) AS DECIMAL(18,2)) AS pis_total,
         CAST(round(sum(cofins), 2) AS DECIMAL(18,2)) AS cofins_total
  FROM pl
  GROUP BY branch_id, invoice_id, rtrim(fiscal_code), customer_id, issued_on, book_value, pis, icms, cofins
),
grpn AS (
  SELECT *, CAST(sales + freight - icms_total - pis_total - cofins_total AS DECIMAL(18,2)) AS net FROM grp
),
net AS (
  SELECT day, branch_id, CAST(sum(net) AS DECIMAL(38,2)) AS net_revenue FROM grpn GROUP BY day, branch_id
),
bmtd AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS value FROM net GROUP BY branch_id
),
btgt AS (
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
),
bkeys AS (
  SELECT branch_id FROM bmtd UNION SELECT branch_id FROM btgt
),
bw AS (
  SELECT k.branch_id, m.value AS actual, t.target, m.branch_id IS NOT NULL AS has_actual, t.branch_id IS NOT NULL AS has_target,
         CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND (SELECT total_days FROM wd) <> 0
              THEN CAST((SELECT elapsed_days FROM wd) AS DOUBLE) / (SELECT total_days FROM wd) END AS expected_pace
  FROM bkeys k
  LEFT JOIN bmtd m ON m.branch_id = k.branch_id
  LEFT JOIN btgt t ON t.branch_id = k.branch_id
),
bw2 AS (
  SELECT *, round_even(CAST(actual AS DOUBLE) / NULLIF(CAST(target AS DOUBLE), 0), 3) AS attainment FROM bw
),
bwide AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CASE branch_id WHEN 1 THEN 'MATRIZ' WHEN 3 THEN 'JOINVILLE' WHEN 4 THEN 'CRICIUMA' WHEN 5 THEN 'CHAPECO' WHEN 8 THEN 'BC' ELSE CAST(branch_id AS VARCHAR) END AS branch, actual, target, attainment, expected_pace,
         round_even(attainment / NULLIF(expected_pace, 0) - 1, 3) AS pace_variance, has_actual, has_target
  FROM bw2
)
SELECT month, branch_id, attainment FROM bwide WHERE has_actual
