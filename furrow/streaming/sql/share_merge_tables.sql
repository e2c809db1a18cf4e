WITH states AS (
    SELECT topic, done, sensor_id, event_time, zone_code, coalesce(temperature, co2, soil_moisture) AS value
    FROM (SELECT * FROM zoned_readings UNION ALL BY NAME SELECT * FROM stored_readings)
    JOIN (SELECT DISTINCT topic, batch_no AS done FROM all_messages) USING (topic)
    WHERE batch_no IS NULL OR batch_no <= done
    QUALIFY row_number() OVER (
        PARTITION BY topic, done, sensor_id, event_time
        ORDER BY batch_no DESC NULLS LAST, value DESC NULLS LAST, humidity DESC NULLS LAST, zone_code
    ) = 1
)
SELECT topic, done AS batch_no, event_time::DATE AS event_date, count(*) AS row_count,
       count(DISTINCT sensor_id) AS sensors, count(*) FILTER (zone_code IS NULL) AS unzoned_rows,
       avg(value) FILTER (isfinite(value)) AS avg_value
FROM states
GROUP BY ALL
