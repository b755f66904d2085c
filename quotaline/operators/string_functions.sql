-- Reference result of string_functions, for DuckDB over the source tables registered as views.
-- Parameters are the job defaults.
SELECT order_id,
       replace(order_id, ',', '') AS order_id_clean,
       substring(note, 24, 8) AS ref_code,
       regexp_replace(note, '^\s+|\s+$', '', 'g') AS note_trimmed,
       strftime(event_on, '%Y.%m.') || CAST(day(event_on) AS VARCHAR) AS event_day,
       replace(order_id, ',', '') || '|' || strftime(event_on, '%Y.%m.') || CAST(day(event_on) AS VARCHAR) AS day_key
FROM order_events
