WITH means AS (
    SELECT zone_code, sensor_id, date_trunc('hour', event_time) AS hour_start, avg(temperature) AS mean
    FROM stored_air
    WHERE plausible AND zone_code IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, mean - median(mean) OVER peers AS deviation
    FROM means
    WINDOW peers AS (PARTITION BY zone_code, hour_start)
    QUALIFY count(*) OVER peers >= 3
)
SELECT zone_code, sensor_id, count(*) AS hours, avg(deviation) AS mean_deviation,
       86400 * regr_slope(deviation, epoch(hour_start)) AS drift_per_day
FROM compared
GROUP BY ALL
HAVING count(*) >= 24
