-- Reference result of target_sheet_gaps, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (as_of 2024-05-17).
WITH sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a
  JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28
    AND rtrim(a.billing_flag) = 'S'
    AND z.sector IS NOT NULL
),
ord AS (
  SELECT h.order_id, s.sector, h.issued_on, h.settled_on
  FROM order_headers h
  JOIN sec s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
  WHERE rtrim(h.status) <> 'C' AND rtrim(h.finance_flag) IN ('S', 'L', 'N')
),
dated AS (
  SELECT order_id, 'EMISSAO' AS basis, issued_on AS day, sector FROM ord
  UNION ALL
  SELECT order_id, 'BAIXA' AS basis, settled_on AS day, sector FROM ord
),
elig AS (
  SELECT order_id, basis, day, sector,
         CASE WHEN day BETWEEN DATE '2024-05-01' AND DATE '2024-05-16' THEN 'CURRENT' ELSE 'PRIOR' END AS period
  FROM dated
  WHERE day BETWEEN DATE '2024-05-01' AND DATE '2024-05-16'
     OR day BETWEEN DATE '2023-05-01' AND DATE '2023-05-16'
),
sold AS (
  SELECT l.order_id, l.unit_price * l.quantity AS amount
  FROM order_lines l
  WHERE rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR'))
),
daily AS (
  SELECT e.day, e.sector, e.basis, e.period, sum(s.amount) AS sales
  FROM sold s
  JOIN elig e ON s.order_id = e.order_id
  GROUP BY e.day, e.sector, e.basis, e.period
),
mtd AS (
  SELECT DATE '2024-05-01' AS month, sector, basis, CAST(round(sum(sales), 2) AS DECIMAL(18,2)) AS value
  FROM daily WHERE period = 'CURRENT' GROUP BY sector, basis
  UNION ALL
  SELECT DATE '2024-05-01' AS month, 'GERAL' AS sector, basis, CAST(round(sum(sales), 2) AS DECIMAL(18,2)) AS value
  FROM daily WHERE period = 'CURRENT' GROUP BY basis
),
py AS (
  SELECT DATE '2023-05-01' AS month, sector, basis, CAST(round(sum(sales), 2) AS DECIMAL(18,2)) AS value
  FROM daily WHERE period = 'PRIOR' GROUP BY sector, basis
  UNION ALL
  SELECT DATE '2023-05-01' AS month, 'GERAL' AS sector, basis, CAST(round(sum(sales), 2) AS DECIMAL(18,2)) AS value
  FROM daily WHERE period = 'PRIOR' GROUP BY basis
),
tgt1 AS (
  SELECT rtrim(sector) AS sector, CAST(round(sum(target), 2) AS DECIMAL(18,2)) AS target
  FROM targets
  WHERE month = DATE '2024-05-01' AND rtrim(scope) = 'SETOR'
  GROUP BY rtrim(sector)
),
tgt AS (
  SELECT DATE '2024-05-01' AS month, sector, 'EMISSAO' AS basis, target FROM tgt1
  UNION ALL
  SELECT DATE '2024-05-01' AS month, sector, 'BAIXA' AS basis, target FROM tgt1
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
keys AS (
  SELECT sector, basis FROM mtd UNION SELECT sector, basis FROM tgt UNION SELECT sector, basis FROM py
),
w AS (
  SELECT k.sector, k.basis, m.value AS actual, t.target, y.value AS prior_year,
         m.sector IS NOT NULL AS has_actual, t.sector IS NOT NULL AS has_target, y.sector IS NOT NULL AS has_prior,
         CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND (SELECT total_days FROM wd) <> 0
              THEN CAST((SELECT elapsed_days FROM wd) AS DOUBLE) / (SELECT total_days FROM wd) END AS pace
  FROM keys k
  LEFT JOIN mtd m ON m.sector = k.sector AND m.basis = k.basis
  LEFT JOIN tgt t ON t.sector = k.sector AND t.basis = k.basis
  LEFT JOIN py y ON y.sector = k.sector AND y.basis = k.basis
),
w2 AS (
  SELECT *, round_even(CAST(actual AS DOUBLE) / NULLIF(CAST(target AS DOUBLE), 0), 3) AS attainment FROM w
),
wide AS (
  SELECT DATE '2024-05-01' AS month, sector, basis, actual, target, attainment,
         CASE WHEN target > 0 THEN round_even(pace, 3) END AS expected_pace,
         round_even(attainment / NULLIF(pace, 0) - 1, 3) AS pace_variance,
         prior_year, has_actual, has_target, has_prior
  FROM w2
),
b_inv AS (
  SELECT branch_id, invoice_id, customer_id, issued_on, finance_flag
  FROM invoices
  WHERE rtrim(status) = 'N' AND issued_on BETWEEN DATE '2024-05-01' AND DATE '2024-05-16' AND branch_id <> 1
),
b_pl AS (
  SELECT l.*, i.customer_id, i.issued_on, i.finance_flag AS invoice_flag
  FROM invoice_lines l
  JOIN b_inv i ON l.branch_id = i.branch_id AND l.invoice_id = i.invoice_id
  WHERE (rtrim(l.line_flag) = 'N' OR (rtrim(l.line_flag) = 'S' AND i.finance_flag IS NOT NULL))
    AND rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR'))
),
b_grp AS (
  SELECT branch_id, invoice_id, rtrim(fiscal_code) AS fiscal_code, customer_id, issued_on AS day,
         book_value, pis, icms, cofins,
         count(*) AS lines,
         CAST(round(sum(unit_price * quantity), 2) AS DECIMAL(18,2)) AS sales,
         CAST(round(sum(freight), 2) AS DECIMAL(18,2)) AS freight,
         CAST(round(sum(icms), 2) AS DECIMAL(18,2)) AS icms_total,
         CAST(round(sum(pis), 2) AS DECIMAL(18,2)) AS pis_total,
         CAST(round(sum(cofins), 2) AS DECIMAL(18,2)) AS cofins_total
  FROM b_pl
  GROUP BY branch_id, invoice_id, rtrim(fiscal_code), customer_id, issued_on, book_value, pis, icms, cofins
),
b_grpn AS (
  SELECT *, CAST(sales + freight - icms_total - pis_total - cofins_total AS DECIMAL(18,2)) AS net FROM b_grp
),
b_net AS (
  SELECT day, branch_id, CAST(sum(net) AS DECIMAL(38,2)) AS net_revenue FROM b_grpn GROUP BY day, branch_id
),
b_bmtd AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CAST(sum(net_revenue) AS DECIMAL(38,2)) AS value FROM b_net GROUP BY branch_id
),
b_btgt AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CAST(sum(target) AS DECIMAL(18,2)) AS target
  FROM targets
  WHERE month = DATE '2024-05-01' AND rtrim(scope) = 'FILIAL' AND branch_id IS NOT NULL
  GROUP BY branch_id
),
b_spine AS (
  SELECT CAST(unnest(generate_series(DATE '2024-05-01', DATE '2024-05-31', INTERVAL 1 DAY)) AS DATE) AS day
),
b_flags AS (
  SELECT day, dayofweek(day) + 1 AS weekday,
         day IN (SELECT day FROM holidays) AS is_holiday,
         isodow(day) <= 5 AND day NOT IN (SELECT day FROM holidays) AS is_working,
         day <= DATE '2024-05-16' AS elapsed
  FROM b_spine
),
b_wd AS (
  SELECT DATE '2024-05-01' AS month,
         CAST(count(*) FILTER (WHERE is_working) AS INTEGER) AS total_days,
         CAST(count(*) FILTER (WHERE is_working AND elapsed) AS INTEGER) AS elapsed_days
  FROM b_flags
),
b_bkeys AS (
  SELECT branch_id FROM b_bmtd UNION SELECT branch_id FROM b_btgt
),
b_bw AS (
  SELECT k.branch_id, m.value AS actual, t.target, m.branch_id IS NOT NULL AS has_actual, t.branch_id IS NOT NULL AS has_target,
         CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND (SELECT total_days FROM b_wd) <> 0
              THEN CAST((SELECT elapsed_days FROM b_wd) AS DOUBLE) / (SELECT total_days FROM b_wd) END AS expected_pace
  FROM b_bkeys k
  LEFT JOIN b_bmtd m ON m.branch_id = k.branch_id
  LEFT JOIN b_btgt t ON t.branch_id = k.branch_id
),
b_bw2 AS (
  SELECT *, round_even(CAST(actual AS DOUBLE) / NULLIF(CAST(target AS DOUBLE), 0), 3) AS attainment FROM b_bw
),
b_bwide AS (
  SELECT DATE '2024-05-01' AS month, branch_id, CASE branch_id WHEN 1 THEN 'MATRIZ' WHEN 3 THEN 'JOINVILLE' WHEN 4 THEN 'CRICIUMA' WHEN 5 THEN 'CHAPECO' WHEN 8 THEN 'BC' ELSE CAST(branch_id AS VARCHAR) END AS branch, actual, target, attainment, expected_pace,
         round_even(attainment / NULLIF(expected_pace, 0) - 1, 3) AS pace_variance, has_actual, has_target
  FROM b_bw2
),
zone_names AS (SELECT rtrim(sector) AS sector FROM zones WHERE zone_id BETWEEN 20 AND 28)
SELECT DISTINCT month, 'SETOR' AS scope, sector AS entity, 'sales without target' AS issue
FROM wide WHERE sector <> 'GERAL' AND has_actual AND NOT has_target
UNION
SELECT DISTINCT month, 'SETOR', sector, 'target without sector'
FROM wide WHERE sector <> 'GERAL' AND has_target AND sector NOT IN (SELECT sector FROM zone_names WHERE sector IS NOT NULL)
UNION
SELECT DISTINCT month, 'SETOR', sector, 'target is null'
FROM wide WHERE sector <> 'GERAL' AND has_target AND target IS NULL
UNION
SELECT DISTINCT month, 'SETOR', sector, 'target is zero'
FROM wide WHERE sector <> 'GERAL' AND has_target AND target = 0
UNION ALL
SELECT month, 'FILIAL', branch, 'revenue without target' FROM b_bwide WHERE has_actual AND NOT has_target
UNION ALL
SELECT month, 'FILIAL', branch, 'target without revenue' FROM b_bwide WHERE has_target AND NOT has_actual
UNION ALL
SELECT month, 'FILIAL', branch, 'target is null' FROM b_bwide WHERE has_target AND target IS NULL
UNION ALL
SELECT month, 'FILIAL', branch, 'target is zero' FROM b_bwide WHERE has_target AND target = 0
