WITH readings AS (
    SELECT *, avg(temperature) OVER (PARTITION BY sensor_id, window_start, batch_no)
              - avg(temperature) OVER (PARTITION BY sensor_id, window_start) AS batch_error
    FROM accepted_readings
    WHERE isfinite(temperature) AND temperature BETWEEN -40 AND 60
)
SELECT sensor_id, window_start, count(DISTINCT batch_no) AS batches, avg(temperature) AS avg_temperature,
       max(abs(batch_error)) AS worst_error
FROM readings
GROUP BY ALL
HAVING batches > 1
