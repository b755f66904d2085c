-- Reference result of ytd_attainment, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (2023-01-01 to 2023-10-31).
WITH sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a
  JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28
    AND rtrim(a.billing_flag) = 'S'
    AND z.sector IS NOT NULL
),
csec AS (
  SELECT DISTINCT customer_id, address_id, sector
  FROM sec
  WHERE customer_id IN (SELECT customer_id FROM customers WHERE rtrim(customer_flag) = 'S')
),
ord AS (
  SELECT h.order_id, s.sector, h.issued_on, h.settled_on
  FROM order_headers h
  JOIN csec s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
  WHERE rtrim(h.status) <> 'C' AND rtrim(h.finance_flag) IN ('S', 'L', 'N')
),
dated AS (
  SELECT order_id, 'EMISSAO' AS basis, issued_on AS day, sector FROM ord
  UNION ALL
  SELECT order_id, 'BAIXA' AS basis, settled_on AS day, sector FROM ord
),
elig AS (
  SELECT order_id, basis, day, sector, 'ALL' AS period
  FROM dated
  WHERE day BETWEEN DATE '2023-01-01' AND DATE '2023-10-31'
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
ends AS (
  SELECT CAST(m AS DATE) AS month, least(last_day(CAST(m AS DATE)), DATE '2023-10-31') AS until
  FROM generate_series(DATE '2023-01-01', DATE '2023-10-31', INTERVAL 1 MONTH) t(m)
),
totals AS (
  SELECT e.month, d.basis, coalesce(d.sector, 'GERAL') AS sector, CAST(round(sum(d.sales), 2) AS DECIMAL(18,2)) AS sales
  FROM ends e JOIN daily d ON d.day <= e.until
  GROUP BY GROUPING SETS ((e.month, d.basis, d.sector), (e.month, d.basis))
),
goals AS (
  SELECT e.month, rtrim(t.sector) AS sector, CAST(sum(t.target) AS DECIMAL(18,2)) AS target
  FROM ends e JOIN targets t ON t.month BETWEEN DATE '2023-01-01' AND e.until
  WHERE rtrim(t.scope) = 'SETOR' AND t.sector IS NOT NULL
  GROUP BY e.month, rtrim(t.sector)
),
every AS (
  SELECT month, sector, basis
  FROM ends, (SELECT sector FROM totals UNION SELECT sector FROM goals), (VALUES ('EMISSAO'), ('BAIXA')) b(basis)
)
SELECT month, sector, basis, sales, target,
       CASE WHEN target <> 0 THEN round_even(CAST(sales AS DOUBLE) / CAST(target AS DOUBLE), 3) END AS attainment
FROM every LEFT JOIN totals USING (month, sector, basis) LEFT JOIN goals USING (month, sector)
