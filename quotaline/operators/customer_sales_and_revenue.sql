-- Reference result of customer_sales_and_revenue, for DuckDB over the source tables registered as views.
WITH inv AS (
  SELECT branch_id, invoice_id, customer_id, issued_on, finance_flag
  FROM invoices
  WHERE rtrim(status) = 'N'  AND branch_id <> 1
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
sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a
  JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28
    AND rtrim(a.billing_flag) = 'S'
    AND z.sector IS NOT NULL
),
ord AS (
  SELECT h.order_id, h.customer_id, s.sector, h.issued_on, h.settled_on
  FROM order_headers h
  JOIN sec s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
  WHERE rtrim(h.status) <> 'C' AND rtrim(h.finance_flag) IN ('S', 'L', 'N')
),
dated AS (
  SELECT order_id, customer_id, 'EMISSAO' AS basis, issued_on AS day, sector FROM ord
  UNION ALL
  SELECT order_id, customer_id, 'BAIXA' AS basis, settled_on AS day, sector FROM ord
),
elig AS (
  SELECT order_id, customer_id, basis, day, sector, 'ALL' AS period
  FROM dated
  WHERE day IS NOT NULL
),
sold AS (
  SELECT l.order_id, l.unit_price * l.quantity AS amount
  FROM order_lines l
  WHERE rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR'))
),
orders AS (
  SELECT CAST(date_trunc('month', e.day) AS DATE) AS month, e.customer_id,
         sum(s.amount) FILTER (WHERE e.basis = 'EMISSAO') AS issued_sales,
         sum(s.amount) FILTER (WHERE e.basis = 'BAIXA') AS settled_sales
  FROM sold s JOIN elig e ON s.order_id = e.order_id GROUP BY 1, 2
),
billed AS (
  SELECT CAST(date_trunc('month', day) AS DATE) AS month, customer_id, CAST(sum(net) AS DECIMAL(38,2)) AS net_revenue
  FROM grpn GROUP BY 1, 2
)
SELECT month, customer_id, issued_sales, settled_sales, net_revenue
FROM orders FULL JOIN billed USING (month, customer_id)
