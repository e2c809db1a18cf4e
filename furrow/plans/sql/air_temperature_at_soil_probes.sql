WITH days AS (
    SELECT is_probe, sensor_id, event_time::DATE AS event_date, min(latitude) AS lat,
           first(longitude ORDER BY latitude, longitude) AS lon, avg(temperature) AS mean
    FROM (
        SELECT true AS is_probe, * FROM stored_soil
        UNION ALL BY NAME
        SELECT false AS is_probe, * FROM stored_air WHERE plausible
    )
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0)
    GROUP BY ALL
), measured AS (
    SELECT a.sensor_id, a.event_date, b.mean,
           2 * 6371000 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
               + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_m,
           CASE WHEN distance_m <= 2000 THEN 1 / pow(greatest(distance_m, 1), 2) END AS weight
    FROM days AS a LEFT JOIN days AS b ON a.event_date = b.event_date AND NOT b.is_probe
    WHERE a.is_probe
)
SELECT sensor_id, event_date, count(weight) AS thermometers, sum(weight * mean) / sum(weight) AS air_temperature
FROM measured
GROUP BY ALL
