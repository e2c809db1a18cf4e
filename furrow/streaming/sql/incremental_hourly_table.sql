SELECT sensor_id, window_start, count(*) AS readings, avg(temperature) AS avg_temperature,
       min(temperature) AS min_temperature, max(temperature) AS max_temperature, max(batch_no) AS last_batch_no
FROM accepted_readings
WHERE temperature BETWEEN -40 AND 60
GROUP BY ALL
