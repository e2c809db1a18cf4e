SELECT * EXCLUDE (varies), (temperature - baseline_mean) / baseline_stddev AS z_score
FROM (
    SELECT *, count(*) OVER baseline AS baseline_points,
           avg(temperature) OVER baseline AS baseline_mean,
           stddev_samp(temperature) OVER baseline AS baseline_stddev,
           min(temperature) OVER baseline < max(temperature) OVER baseline AS varies
    FROM temperature_points
    WINDOW baseline AS (
        PARTITION BY sensor_id ORDER BY epoch_us(event_time) RANGE BETWEEN 21600000000 PRECEDING AND 1 PRECEDING
    )
)
WHERE baseline_points >= 5 AND varies AND abs(temperature - baseline_mean) > 4 * baseline_stddev
