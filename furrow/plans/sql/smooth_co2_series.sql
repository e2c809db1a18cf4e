WITH RECURSIVE series AS MATERIALIZED (
    SELECT sensor_id, event_time, max(co2) AS co2, row_number() OVER (PARTITION BY sensor_id ORDER BY event_time) AS n
    FROM stored_co2
    WHERE plausible
    GROUP BY sensor_id, event_time
), walked AS (
    SELECT *, co2 AS smoothed FROM series WHERE n = 1
    UNION ALL
    SELECT point.*,
           point.co2 + (walked.smoothed - point.co2)
                       * pow(0.5, (epoch_us(point.event_time) - epoch_us(walked.event_time)) / 3600e6)
    FROM walked JOIN series AS point ON point.sensor_id = walked.sensor_id AND point.n = walked.n + 1
)
SELECT sensor_id, event_time, co2, smoothed FROM walked
