SELECT sensor_id, min(event_time) AS run_start, max(event_time) AS run_end, temperature, count(*) AS points
FROM (
    SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time)
              - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY event_time) AS run_no
    FROM temperature_points
)
GROUP BY sensor_id, temperature, run_no
HAVING points >= 6 AND run_end >= run_start + INTERVAL 3 HOUR
