WITH instants AS (
    SELECT sensor_id, event_time, min(zone_code) AS zone_code FROM stored_air GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY sensor_id, zone_code ORDER BY event_time) AS run_no
    FROM instants
)
SELECT sensor_id, min(event_time) AS valid_from,
       lead(min(event_time)) OVER (PARTITION BY sensor_id ORDER BY min(event_time)) AS valid_to,
       zone_code, count(*) AS points
FROM numbered
GROUP BY sensor_id, zone_code, run_no
