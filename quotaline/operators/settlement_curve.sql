-- Reference result of settlement_curve, for DuckDB over the source tables registered as views.
-- The cutoff is the day before the default run date.
WITH sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28 AND rtrim(a.billing_flag) = 'S' AND z.sector IS NOT NULL
),
sold AS (
  SELECT date_trunc('month', h.issued_on)::DATE AS month, s.sector, h.settled_on, coalesce(l.unit_price * l.quantity, 0) AS amount
  FROM order_lines l
  JOIN order_headers h ON l.order_id = h.order_id
  JOIN sec s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
  WHERE rtrim(h.status) <> 'C' AND rtrim(h.finance_flag) IN ('S', 'L', 'N') AND h.issued_on <= DATE '2024-05-16'
    AND rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR'))
),
aged AS (
  SELECT s.*, CAST(a.age AS INTEGER) AS age, least(DATE '2024-05-16', last_day(month + to_months(CAST(a.age AS INTEGER)))) AS until
  FROM sold s JOIN range(0, 600) a(age) ON a.age <= date_diff('month', month, DATE '2024-05-16')
),
totals AS (
  SELECT month, coalesce(sector, 'GERAL') AS sector, age, CAST(sum(amount) AS DECIMAL(38,7)) AS issued,
         CAST(coalesce(sum(amount) FILTER (settled_on <= until), 0) AS DECIMAL(38,7)) AS settled
  FROM aged GROUP BY GROUPING SETS ((month, sector, age), (month, age))
)
SELECT *, CASE WHEN issued <> 0 THEN CAST(settled AS DOUBLE) / CAST(issued AS DOUBLE) END AS share FROM totals
