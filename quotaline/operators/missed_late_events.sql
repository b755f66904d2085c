-- Reference result of missed_late_events, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (stage 1810).
WITH ev AS (
  SELECT DISTINCT * FROM order_events
  WHERE rtrim(stage) = '1810' AND order_id IN (SELECT order_id FROM order_routes)
)
SELECT event_on, count(*) AS missed, count(DISTINCT replace(order_id, ',', '')) AS orders
FROM ev
WHERE CAST(recorded_at AS DATE) > event_on + 1
GROUP BY event_on
