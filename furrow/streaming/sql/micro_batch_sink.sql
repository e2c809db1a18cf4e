SELECT row_number() OVER (ORDER BY batch_no) - 1 AS micro_batch, batch_no, count(event_time) AS readings,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM checked_messages
WHERE topic = 'temperature_humidity'
GROUP BY batch_no
QUALIFY readings > 0
