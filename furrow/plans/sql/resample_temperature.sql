WITH spans AS (
    SELECT *, lag(event_time) OVER series AS since, lag(temperature) OVER series AS earlier,
           epoch_us(event_time) - epoch_us(since) AS span
    FROM temperature_points
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time)
), crossed AS (
    SELECT *, unnest(range(date_trunc('hour', since) + INTERVAL 1 HOUR, event_time, INTERVAL 1 HOUR)) AS grid_time
    FROM spans
    WHERE span <= 21600000000
)
SELECT sensor_id, grid_time,
       earlier + (temperature - earlier) * (epoch_us(grid_time) - epoch_us(since)) / span AS temperature,
       span / 1e6 AS span_seconds
FROM crossed
UNION ALL
SELECT sensor_id, event_time, temperature, 0 FROM temperature_points WHERE event_time = date_trunc('hour', event_time)
