SELECT batch_no, sensor_id, window_start, window_end, avg(temperature) AS avg_temperature
FROM accepted_readings
WHERE topic = 'temperature_humidity'
GROUP BY ALL
