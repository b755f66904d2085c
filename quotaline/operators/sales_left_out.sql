-- Reference result of sales_left_out, for DuckDB over the source tables registered as views.
WITH sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28 AND rtrim(a.billing_flag) = 'S' AND z.sector IS NOT NULL
),
judged AS (
  SELECT date_trunc('month', h.issued_on)::DATE AS month, s.sector, l.order_id, l.unit_price * l.quantity AS amount,
         CASE WHEN h.order_id IS NULL THEN 'NO_ORDER'
              WHEN rtrim(h.status) = 'C' THEN 'CANCELLED'
              WHEN h.finance_flag IS NULL OR rtrim(h.finance_flag) NOT IN ('S', 'L', 'N') THEN 'FINANCE'
              WHEN s.sector IS NULL THEN 'NO_SECTOR'
              WHEN rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR')) THEN 'COUNTED'
              ELSE 'NATURE' END AS reason
  FROM order_lines l
  LEFT JOIN order_headers h ON l.order_id = h.order_id
  LEFT JOIN sec s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
)
SELECT month, sector, reason, count(DISTINCT order_id) AS orders, count(*) AS lines, CAST(sum(amount) AS DECIMAL(38,7)) AS value
FROM judged GROUP BY month, sector, reason
