-- Reference result of branch_mtd_revenue, for DuckDB over the source tables registered as views.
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
)
SELECT month, branch_id, value FROM bmtd
