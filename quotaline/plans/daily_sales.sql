-- Daily sales per sector and basis for the month to date and the same days a year earlier.
-- The bound parameter :as_of is the run date; the report covers the month of the day
-- before it, up to that day, and the same calendar days twelve months earlier.
-- Inputs: order_headers, order_lines, fiscal_codes, addresses, zones.
WITH sectors AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM {addresses} a
  JOIN {zones} z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28
    AND rtrim(a.billing_flag) = 'S'
    AND z.sector IS NOT NULL
),
orders AS (
  SELECT h.order_id, s.sector, h.issued_on, h.settled_on
  FROM {order_headers} h
  JOIN sectors s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
  WHERE rtrim(h.status) <> 'C'
    AND rtrim(h.finance_flag) IN ('S', 'L', 'N')
    AND (h.issued_on BETWEEN trunc(date_sub(:as_of, 1), 'MM') AND date_sub(:as_of, 1)
      OR h.issued_on BETWEEN add_months(trunc(date_sub(:as_of, 1), 'MM'), -12) AND add_months(date_sub(:as_of, 1), -12)
      OR h.settled_on BETWEEN trunc(date_sub(:as_of, 1), 'MM') AND date_sub(:as_of, 1)
      OR h.settled_on BETWEEN add_months(trunc(date_sub(:as_of, 1), 'MM'), -12) AND add_months(date_sub(:as_of, 1), -12))
),
dated AS (
  SELECT order_id, sector, basis, day
  FROM orders
  UNPIVOT (day FOR basis IN (issued_on AS EMISSAO, settled_on AS BAIXA))
),
in_period AS (
  SELECT order_id, sector, basis, day
  FROM dated
  WHERE day BETWEEN trunc(date_sub(:as_of, 1), 'MM') AND date_sub(:as_of, 1)
     OR day BETWEEN add_months(trunc(date_sub(:as_of, 1), 'MM'), -12) AND add_months(date_sub(:as_of, 1), -12)
),
sale_lines AS (
  SELECT l.order_id, l.unit_price * l.quantity AS amount
  FROM {order_lines} l
  LEFT SEMI JOIN {fiscal_codes} f
    ON rtrim(l.fiscal_code) = rtrim(f.fiscal_code) AND rtrim(f.nature) IN ('V', 'R', 'SR')
)
SELECT p.day, p.sector, p.basis, sum(l.amount) AS sales
FROM sale_lines l
JOIN in_period p ON l.order_id = p.order_id
GROUP BY p.day, p.sector, p.basis
