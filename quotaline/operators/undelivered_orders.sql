-- Reference result of undelivered_orders, for DuckDB over the source tables registered as views.
WITH ev AS (
  SELECT DISTINCT order_id, event_on, note, recorded_at, replace(order_id, ',', '') AS plain,
         order_id IN (SELECT order_id FROM order_routes) AS routed
  FROM order_events WHERE rtrim(stage) = '1810'
)
SELECT plain AS order_id, CASE WHEN bool_or(routed) THEN 'LATE' ELSE 'NO_ROUTE' END AS reason,
       min(event_on) AS released_on, count(*) AS events
FROM ev GROUP BY plain
HAVING NOT bool_or(routed AND CAST(recorded_at AS DATE) <= event_on + 1)
