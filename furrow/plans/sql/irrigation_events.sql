WITH rises AS (
    SELECT sensor_id, event_time, lag(soil_moisture) OVER series AS moisture_before, soil_moisture AS moisture_after
    FROM soil_points
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time)
    QUALIFY event_time <= lag(event_time) OVER series + INTERVAL 3 HOUR AND moisture_after - moisture_before > 12
)
SELECT *, (epoch_us(event_time) - lag(epoch_us(event_time)) OVER (PARTITION BY sensor_id ORDER BY event_time))
          / 3600e6 AS hours_since_last
FROM rises
