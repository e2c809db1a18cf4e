SELECT sensor_id, time_bucket(INTERVAL 6 HOUR, event_time) AS bucket_start,
       count(*) AS points,
       first(temperature ORDER BY event_time) AS first_value,
       last(temperature ORDER BY event_time) AS last_value,
       min(temperature) AS min_value,
       first(event_time ORDER BY temperature, event_time) AS min_time,
       max(temperature) AS max_value,
       first(event_time ORDER BY temperature DESC, event_time) AS max_time
FROM temperature_points
GROUP BY ALL
