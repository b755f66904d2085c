-- Reference result of numeric_functions, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
SELECT branch_id, invoice_id,
       unit_price * quantity AS amount,
       CAST(round(unit_price * quantity, 2) AS DECIMAL(18,2)) AS amount_cents,
       CAST(CAST(round(unit_price * quantity, 2) AS DECIMAL(18,2)) + freight - icms - pis - cofins AS DECIMAL(18,2)) AS net_line,
       CAST(book_value - (CAST(round(unit_price * quantity, 2) AS DECIMAL(18,2)) + freight) AS DECIMAL(18,2)) AS book_gap,
       round_even(CAST(icms + pis + cofins AS DOUBLE) / NULLIF(CAST(book_value AS DOUBLE), 0), 3) AS tax_share,
       CASE branch_id WHEN 1 THEN 'MATRIZ' WHEN 3 THEN 'JOINVILLE' WHEN 4 THEN 'CRICIUMA' WHEN 5 THEN 'CHAPECO' WHEN 8 THEN 'BC' ELSE CAST(branch_id AS VARCHAR) END AS branch
FROM invoice_lines
