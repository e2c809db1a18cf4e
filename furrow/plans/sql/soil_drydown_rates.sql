WITH marked AS (
    SELECT *, coalesce(event_time - lag(event_time) OVER series > INTERVAL 3 HOUR
                       OR soil_moisture - lag(soil_moisture) OVER series > 12, true) AS starts
    FROM soil_points
    WHERE soil_moisture > 0
    WINDOW series AS (PARTITION BY sensor_id ORDER BY event_time)
), spells AS (
    SELECT *, max(event_time) FILTER (starts) OVER (PARTITION BY sensor_id ORDER BY event_time) AS spell_start,
           (epoch_us(event_time) - epoch_us(spell_start)) / 86400e6 AS days
    FROM marked
)
SELECT sensor_id, spell_start, max(event_time) AS spell_end, count(*) AS points,
       exp(regr_intercept(ln(soil_moisture), days)) AS start_moisture,
       -regr_slope(ln(soil_moisture), days) AS decay_per_day,
       CASE WHEN start_moisture > 20 AND decay_per_day > 0.001
            THEN ln(start_moisture / 20) / decay_per_day END AS days_to_dry
FROM spells
GROUP BY sensor_id, spell_start
HAVING points >= 12 AND spell_end - spell_start >= INTERVAL 12 HOUR
