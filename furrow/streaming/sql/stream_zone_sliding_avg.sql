SELECT zone_code, opens AS window_start, opens + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
       avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM (
    SELECT sensor_id, temperature,
           time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM accepted_readings
    WHERE temperature BETWEEN -40 AND 60
)
JOIN (SELECT DISTINCT sensor_id, zone_code FROM registry_listings WHERE zone_code IS NOT NULL) USING (sensor_id)
GROUP BY ALL
