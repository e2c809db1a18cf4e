WITH holds AS (
    SELECT *, least(lead(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time),
                    event_time + INTERVAL 2 HOUR) AS held_until,
           event_time::DATE + INTERVAL 1 DAY AS midnight
    FROM soil_points
), pieces AS (
    SELECT sensor_id, soil_moisture, event_time::DATE AS event_date,
           epoch_us(least(held_until, midnight)) - epoch_us(event_time) AS held
    FROM holds
    UNION ALL
    SELECT sensor_id, soil_moisture, midnight::DATE, epoch_us(held_until) - epoch_us(midnight)
    FROM holds
    WHERE held_until > midnight
)
SELECT sensor_id, event_date, sum(held) / 1e6 AS covered_seconds,
       sum(held * soil_moisture) / sum(held) AS avg_soil_moisture,
       sum(if(soil_moisture < 20, held, 0)) / 1e6 AS dry_seconds
FROM pieces
GROUP BY ALL
