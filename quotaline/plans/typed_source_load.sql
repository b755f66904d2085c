-- Reference result of typed_source_load, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
SELECT 'zones' AS table_name, count(*) AS rows FROM zones
UNION ALL
SELECT 'fiscal_codes' AS table_name, count(*) AS rows FROM fiscal_codes
UNION ALL
SELECT 'holidays' AS table_name, count(*) AS rows FROM holidays
UNION ALL
SELECT 'targets' AS table_name, count(*) AS rows FROM targets
UNION ALL
SELECT 'customers' AS table_name, count(*) AS rows FROM customers
UNION ALL
SELECT 'addresses' AS table_name, count(*) AS rows FROM addresses
UNION ALL
SELECT 'order_headers' AS table_name, count(*) AS rows FROM order_headers
UNION ALL
SELECT 'order_lines' AS table_name, count(*) AS rows FROM order_lines
UNION ALL
SELECT 'invoices' AS table_name, count(*) AS rows FROM invoices
UNION ALL
SELECT 'invoice_lines' AS table_name, count(*) AS rows FROM invoice_lines
UNION ALL
SELECT 'order_events' AS table_name, count(*) AS rows FROM order_events
UNION ALL
SELECT 'order_routes' AS table_name, count(*) AS rows FROM order_routes
