WITH RECURSIVE observed AS (
    SELECT zone_code, sensor_id, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS mean
    FROM stored_air
    WHERE plausible AND zone_code IS NOT NULL
    GROUP BY zone_code, sensor_id, hour_start
    QUALIFY count(*) OVER (PARTITION BY zone_code, hour_start) >= 2
), fitted AS (
    SELECT *, 0 AS iteration, 0::DOUBLE AS offset_degrees FROM observed
    UNION ALL
    SELECT zone_code, sensor_id, hour_start, mean, iteration + 1, avg(mean - zone_level) OVER (PARTITION BY sensor_id)
    FROM (SELECT *, avg(mean - offset_degrees) OVER (PARTITION BY zone_code, hour_start) AS zone_level FROM fitted)
    WHERE iteration < 10
)
SELECT sensor_id, count(*) AS observations, min(offset_degrees) AS offset_degrees
FROM fitted
WHERE iteration = 10
GROUP BY ALL
