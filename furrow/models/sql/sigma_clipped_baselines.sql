WITH RECURSIVE clipping AS (
    SELECT sensor_id, count(*) AS readings, 0 AS rounds, list(temperature) AS remaining
    FROM stored_air
    WHERE isfinite(temperature)
    GROUP BY sensor_id
    UNION ALL
    SELECT sensor_id, readings, rounds + 1, survivors
    FROM (
        SELECT *, [value FOR value IN remaining IF abs(value - mean) <= 3 * deviation] AS survivors
        FROM (SELECT *, list_avg(remaining) AS mean, list_stddev_samp(remaining) AS deviation FROM clipping)
    )
    WHERE list_min(remaining) < list_max(remaining) AND len(survivors) < len(remaining)
)
SELECT sensor_id, readings, len(remaining) AS kept, rounds, list_avg(remaining) AS clipped_mean,
       if(list_min(remaining) = list_max(remaining), 0, list_stddev_samp(remaining)) AS clipped_stddev
FROM clipping
QUALIFY rounds = max(rounds) OVER (PARTITION BY sensor_id)
