WITH steps AS (
    SELECT sent_id, record_time,
           record_time > lag(record_time) OVER (PARTITION BY sent_id ORDER BY record_time) + INTERVAL 30 MINUTE AS opens
    FROM checked_messages
    WHERE topic = 'temperature_humidity' AND outcome = 'unknown_sensor'
)
SELECT sent_id, min(record_time) AS session_start, max(record_time) AS session_end, count(*) AS messages
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sent_id ORDER BY record_time) AS session_no FROM steps)
GROUP BY sent_id, session_no
