WITH aged AS (
    SELECT *, event_time::DATE < (max(event_time) OVER ())::DATE - 7 AS expired FROM stored_soil
)
SELECT 'raw' AS tier, sensor_id, event_time AS period_start, 1::BIGINT AS row_count,
       soil_moisture AS min_value, soil_moisture AS avg_value, soil_moisture AS max_value
FROM aged
WHERE NOT expired
UNION ALL
SELECT 'daily', sensor_id, event_time::DATE::TIMESTAMP, count(*),
       min(soil_moisture) FILTER (plausible), avg(soil_moisture) FILTER (plausible),
       max(soil_moisture) FILTER (plausible)
FROM aged
WHERE expired
GROUP BY ALL
