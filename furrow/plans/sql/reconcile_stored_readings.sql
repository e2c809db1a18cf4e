WITH stored AS (
    SELECT topic, sensor_id, event_time, [max(temperature), max(humidity), max(co2), max(soil_moisture)] AS kept
    FROM stored_readings
    GROUP BY ALL
), retained AS (
    SELECT topic, sensor_id, event_time, [max(temperature), max(humidity), max(co2), max(soil_moisture)] AS sent
    FROM accepted_readings
    GROUP BY ALL
)
SELECT topic, event_time::DATE AS event_date,
       count(*) FILTER (kept IS NOT DISTINCT FROM sent) AS matching,
       count(*) FILTER (kept IS NOT NULL AND sent IS NOT NULL AND kept IS DISTINCT FROM sent) AS differing,
       count(*) FILTER (sent IS NULL) AS only_stored,
       count(*) FILTER (kept IS NULL) AS only_sent
FROM stored FULL JOIN retained USING (topic, sensor_id, event_time)
GROUP BY ALL
