SELECT batch_no, sensor_id, window_start, sum(count(*)) OVER so_far::BIGINT AS readings,
       sum(sum(humidity)) OVER so_far / readings AS avg_humidity
FROM timely_readings
WHERE topic = 'temperature_humidity'
GROUP BY batch_no, sensor_id, window_start
WINDOW so_far AS (PARTITION BY sensor_id, window_start ORDER BY batch_no)
