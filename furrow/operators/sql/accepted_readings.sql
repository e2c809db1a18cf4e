SELECT *, date_trunc('hour', event_time) AS window_start, window_start + INTERVAL 1 HOUR AS window_end
FROM checked_messages
WHERE outcome = 'ok'
