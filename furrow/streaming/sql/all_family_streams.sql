WITH stored AS (
    SELECT topic, count(*) AS raw_rows, count(DISTINCT (sensor_id, event_time)) AS merged_rows
    FROM zoned_readings
    GROUP BY ALL
)
SELECT topic, count(outcome) AS messages,
       count(*) FILTER (outcome = 'unknown_sensor') AS unknown_sensor,
       count(*) FILTER (outcome = 'ok') AS accepted,
       coalesce(max(raw_rows), 0) AS raw_rows,
       coalesce(max(merged_rows), 0) AS merged_rows,
       max(event_time) AS last_event_time
FROM (VALUES ('temperature_humidity'), ('co2'), ('soil_moisture')) AS topics (topic)
LEFT JOIN checked_messages USING (topic)
LEFT JOIN stored USING (topic)
GROUP BY ALL
