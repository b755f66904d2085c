-- Reference result of source_validation_report, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
SELECT 'lines_without_order' AS rule, count(*) AS rows FROM order_lines WHERE order_id NOT IN (SELECT order_id FROM order_headers)
UNION ALL SELECT 'lines_unknown_code', count(*) FROM order_lines WHERE rtrim(fiscal_code) NOT IN (SELECT rtrim(fiscal_code) FROM fiscal_codes)
UNION ALL SELECT 'invoice_lines_without_invoice', count(*) FROM invoice_lines l
  WHERE NOT EXISTS (SELECT 1 FROM invoices i WHERE i.branch_id = l.branch_id AND i.invoice_id = l.invoice_id)
UNION ALL SELECT 'addresses_unknown_zone', count(*) FROM addresses WHERE zone_id IS NOT NULL AND zone_id NOT IN (SELECT zone_id FROM zones)
UNION ALL SELECT 'orders_without_address', count(*) FROM order_headers h
  WHERE NOT EXISTS (SELECT 1 FROM addresses a WHERE a.customer_id = h.customer_id AND a.address_id = h.address_id)
UNION ALL SELECT 'orders_settled_before_issue', count(*) FROM order_headers WHERE settled_on < issued_on
UNION ALL SELECT 'repeated_events', (SELECT count(*) FROM order_events) - (SELECT count(*) FROM (SELECT DISTINCT * FROM order_events))
UNION ALL SELECT 'targets_off_month', count(*) FROM targets WHERE dayofmonth(month) <> 1
