-- Reference result of postable_invoice_lines, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
WITH pl AS (
  SELECT l.*, i.customer_id, i.issued_on, i.finance_flag
  FROM invoice_lines l
  JOIN invoices i ON l.branch_id = i.branch_id AND l.invoice_id = i.invoice_id
  WHERE rtrim(i.status) = 'N'
    AND (rtrim(l.line_flag) = 'N' OR (rtrim(l.line_flag) = 'S' AND i.finance_flag IS NOT NULL))
    AND rtrim(l.fiscal_code) IN (SELECT rtrim(fiscal_code) FROM fiscal_codes WHERE rtrim(nature) IN ('V', 'R', 'SR'))
)
SELECT branch_id, invoice_id, fiscal_code, line_flag, unit_price, quantity, freight, book_value, pis, icms, cofins,
       customer_id, issued_on, finance_flag
FROM pl
