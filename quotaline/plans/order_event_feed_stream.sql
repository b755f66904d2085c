-- Reference result of order_event_feed_stream, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults (stage 1810).
WITH ev AS (
  SELECT * FROM order_events
  WHERE rtrim(stage) = '1810'
    AND event_on BETWEEN CAST(recorded_at AS DATE) - 1 AND CAST(recorded_at AS DATE)
    AND order_id IN (SELECT order_id FROM order_routes)
)
SELECT DISTINCT replace(order_id, ',', '') AS order_id, substring(note, 24, 8) AS ref_code, 'N' AS status,
       strftime(event_on, '%Y.%m.') || CAST(day(event_on) AS VARCHAR) AS event_day
FROM ev
