WITH models AS (
    SELECT sensor_id, avg(temperature) AS t_mean, avg(humidity) AS h_mean, stddev_samp(temperature) AS t_deviation,
           stddev_samp(humidity) AS h_deviation, corr(temperature, humidity) AS r
    FROM stored_air
    WHERE plausible AND isfinite(humidity) AND humidity BETWEEN 0 AND 100 AND event_time < TIMESTAMP '2025-04-11'
    GROUP BY ALL
    HAVING count(*) >= 30 AND min(temperature) < max(temperature) AND min(humidity) < max(humidity) AND abs(r) < 0.9999
)
SELECT msg_partition, msg_offset, sensor_id, event_time,
       CASE WHEN temperature BETWEEN -40 AND 60 AND humidity BETWEEN 0 AND 100
            THEN (x * x - 2 * r * x * y + y * y) / (1 - r * r) END AS score,
       score > 16 AS anomalous
FROM (
    SELECT *, (temperature - t_mean) / t_deviation AS x, (humidity - h_mean) / h_deviation AS y
    FROM accepted_readings LEFT JOIN models USING (sensor_id)
    WHERE topic = 'temperature_humidity'
)
