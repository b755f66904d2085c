-- Reference result of order_fulfilment_times, for DuckDB over the source tables registered as views.
WITH sec AS (
  SELECT a.customer_id, a.address_id, rtrim(z.sector) AS sector
  FROM addresses a JOIN zones z ON a.zone_id = z.zone_id
  WHERE a.zone_id BETWEEN 20 AND 28 AND rtrim(a.billing_flag) = 'S' AND z.sector IS NOT NULL
),
placed AS (
  SELECT DISTINCT h.order_id, h.issued_on, s.sector
  FROM order_headers h JOIN sec s ON h.customer_id = s.customer_id AND h.address_id = s.address_id
  WHERE rtrim(h.status) <> 'C'
),
every AS (SELECT * FROM placed UNION SELECT order_id, issued_on, 'GERAL' FROM placed),
released AS (
  SELECT replace(order_id, ',', '') AS number, min(event_on) AS released_on FROM order_events WHERE rtrim(stage) = '1810' GROUP BY 1
),
planned AS (SELECT replace(order_id, ',', '') AS number, min(planned_on) AS planned_on FROM order_routes GROUP BY 1),
steps AS (
  SELECT date_trunc('month', issued_on)::DATE AS month, sector, released_on - issued_on AS release, planned_on - released_on AS delivery
  FROM every e LEFT JOIN released r ON r.number = CAST(e.order_id AS VARCHAR) LEFT JOIN planned p ON p.number = CAST(e.order_id AS VARCHAR)
)
SELECT month, sector, count(*) AS orders, count(release) AS released, count(delivery) AS planned,
       CAST(quantile_disc(release, 0.5) AS INTEGER) AS release_p50, CAST(quantile_disc(release, 0.9) AS INTEGER) AS release_p90,
       CAST(quantile_disc(delivery, 0.5) AS INTEGER) AS delivery_p50, CAST(quantile_disc(delivery, 0.9) AS INTEGER) AS delivery_p90
FROM steps GROUP BY month, sector
