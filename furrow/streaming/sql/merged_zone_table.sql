SELECT topic, event_time::DATE AS event_date, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (zone_code IS NULL) AS unzoned_rows,
       min(event_time) AS first_event_time, max(event_time) AS last_event_time
FROM (SELECT topic, sensor_id, event_time, min(zone_code) AS zone_code FROM zoned_readings GROUP BY ALL)
GROUP BY ALL
