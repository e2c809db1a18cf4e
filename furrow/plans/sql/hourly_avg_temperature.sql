SELECT sensor_id, window_start, window_end, count(*) AS readings, avg(temperature) AS avg_temperature
FROM accepted_readings
WHERE topic = 'temperature_humidity'
GROUP BY ALL
