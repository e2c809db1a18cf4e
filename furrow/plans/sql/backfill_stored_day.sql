SELECT event_time::DATE AS event_date,
       count(*) AS row_count,
       count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (zone_code IS NULL) AS unzoned_rows,
       avg(co2) FILTER (co2 BETWEEN 0 AND 10000) AS avg_co2
FROM (
    SELECT sensor_id, event_time, co2, zone_code FROM stored_co2 WHERE event_time::DATE <> DATE '2025-04-11'
    UNION ALL
    SELECT sensor_id, event_time, co2, zone_code
    FROM zoned_readings
    WHERE topic = 'co2' AND event_time::DATE = DATE '2025-04-11'
)
GROUP BY ALL
