WITH steps AS (
    SELECT *, coalesce(lag(temperature) OVER series > 0
                       OR event_time > lag(event_time) OVER series + INTERVAL 2 HOUR, true) AS opens
    FROM temperature_points
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time)
), freezing AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY sensor_id ORDER BY event_time) AS episode_no
    FROM steps
    WHERE temperature <= 0
)
SELECT sensor_id, min(event_time) AS episode_start, max(event_time) AS episode_end,
       count(*) AS points, min(temperature) AS min_temperature
FROM freezing
GROUP BY sensor_id, episode_no
