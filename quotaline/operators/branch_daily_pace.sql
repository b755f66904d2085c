-- Reference result of branch_daily_pace, for DuckDB over the source tables registered as views.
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
pace AS (
SELECT t.month, t.branch_id,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND w.total_days <> 0 THEN CAST(t.target AS DOUBLE) / w.total_days END AS daily_target,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND w.total_days <> 0 THEN CAST(t.target AS DOUBLE) / w.total_days * w.elapsed_days END AS target_to_date,
       CASE WHEN t.target IS NOT NULL AND t.target <> 0 AND w.total_days <> 0 THEN CAST(w.elapsed_days AS DOUBLE) / w.total_days END AS expected_pace
FROM btgt t JOIN wd w ON t.month = w.month
),
branches AS (SELECT branch_id FROM net UNION SELECT branch_id FROM pace WHERE branch_id <> 1),
every AS (
  SELECT f.day, b.branch_id, CASE WHEN n.branch_id IS NULL THEN 0 ELSE n.net_revenue END AS net_revenue,
         CASE WHEN p.daily_target IS NOT NULL THEN CASE WHEN f.is_working THEN p.daily_target ELSE 0 END END AS daily_target
  FROM flags f CROSS JOIN branches b
  LEFT JOIN net n ON n.day = f.day AND n.branch_id = b.branch_id
  LEFT JOIN pace p ON p.branch_id = b.branch_id
  WHERE f.elapsed
)
SELECT day, branch_id, CAST(net_revenue AS DECIMAL(38,2)) AS net_revenue, daily_target,
       CASE WHEN daily_target <> 0 THEN round_even(CAST(net_revenue AS DOUBLE) / daily_target, 3) END AS attainment,
       CAST(sum(coalesce(net_revenue, 0)) OVER so_far AS DECIMAL(38,2)) AS revenue_to_date,
       sum(daily_target) OVER so_far AS target_to_date
FROM every
WINDOW so_far AS (PARTITION BY branch_id ORDER BY day)
