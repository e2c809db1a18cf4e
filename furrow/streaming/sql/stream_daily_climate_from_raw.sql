WITH sensor_hours AS (
    SELECT zone_code, sensor_id, window_start, count(*) AS readings, avg(temperature) AS mean
    FROM (
        SELECT DISTINCT zone_code, sensor_id, window_start, event_time, temperature
        FROM zoned_readings
        WHERE zone_code IS NOT NULL AND isfinite(temperature) AND temperature BETWEEN -40 AND 60
    )
    GROUP BY ALL
), zone_hours AS (
    SELECT zone_code, window_start, sum(readings) AS readings, avg(mean) AS mean FROM sensor_hours GROUP BY ALL
)
SELECT zone_code, window_start::DATE AS event_date, sum(readings)::BIGINT AS readings, count(*)::INT AS hours,
       avg(mean) AS avg_temperature, min(mean) AS min_hourly, max(mean) AS max_hourly
FROM zone_hours
GROUP BY ALL
