WITH sides AS (
    SELECT false AS live, sensor_id, temperature, humidity, co2, soil_moisture
    FROM stored_readings WHERE event_time < TIMESTAMP '2025-04-11'
    UNION ALL SELECT true, sensor_id, temperature, humidity, co2, soil_moisture FROM accepted_readings
), steps AS (
    SELECT *, coalesce(lead(value) OVER rising - value, 0) AS width,
           abs(count(*) FILTER (live) OVER rising / nullif(count(*) FILTER (live) OVER series, 0)
               - count(*) FILTER (NOT live) OVER rising / nullif(count(*) FILTER (NOT live) OVER series, 0)) AS gap
    FROM sides UNPIVOT (value FOR measure IN (temperature, humidity, co2, soil_moisture))
    WHERE isfinite(value) AND value BETWEEN if(measure = 'temperature', -40, 0)
          AND CASE measure WHEN 'temperature' THEN 60 WHEN 'co2' THEN 10000 ELSE 100 END
    WINDOW series AS (PARTITION BY measure, sensor_id), rising AS (PARTITION BY measure, sensor_id ORDER BY value)
)
SELECT measure, sensor_id, count(*) FILTER (NOT live) AS stored_values, count(*) FILTER (live) AS live_values,
       max(gap) AS max_share_gap, sum(gap * width) AS shift_distance,
       avg(value) FILTER (live) - avg(value) FILTER (NOT live) AS mean_shift
FROM steps
GROUP BY ALL
