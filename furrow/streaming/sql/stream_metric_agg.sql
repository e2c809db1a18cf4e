SELECT measure, sensor_id, window_start, window_end, count(*) AS readings, avg(value) AS avg_value
FROM (
    SELECT *, unnest(['temperature', 'humidity', 'co2', 'soil_moisture']) AS measure,
           unnest([temperature, humidity, co2, soil_moisture]) AS value
    FROM timely_readings
    WHERE window_end <= final_watermark
)
WHERE value IS NOT NULL
GROUP BY ALL
