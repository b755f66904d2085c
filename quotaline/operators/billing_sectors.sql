-- Reference result of billing_sectors, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
WITH sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a
  JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28
    AND rtrim(a.billing_flag) = 'S'
    AND z.sector IS NOT NULL
)
SELECT customer_id, address_id, sector FROM sec
