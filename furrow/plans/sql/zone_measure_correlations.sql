WITH means AS (
    SELECT zone_code, measure, date_trunc('hour', event_time) AS hour_start, avg(value) AS mean
    FROM (
        SELECT zone_code, event_time, 'temperature' AS measure, temperature AS value FROM stored_air WHERE plausible
        UNION ALL SELECT zone_code, event_time, 'humidity', humidity FROM stored_air WHERE humidity BETWEEN 0 AND 100
        UNION ALL SELECT zone_code, event_time, 'co2', co2 FROM stored_co2 WHERE plausible
        UNION ALL SELECT zone_code, event_time, 'soil_moisture', soil_moisture FROM stored_soil WHERE plausible
    )
    WHERE isfinite(value)
    GROUP BY ALL
)
SELECT zone_code, a.measure AS measure_a, b.measure AS measure_b, count(*) AS hours,
       CASE WHEN max(a.mean) - min(a.mean) >= 1e-6 AND max(b.mean) - min(b.mean) >= 1e-6
            THEN corr(a.mean, b.mean) END AS correlation
FROM means AS a JOIN means AS b USING (zone_code, hour_start)
WHERE a.measure < b.measure
GROUP BY ALL
HAVING count(*) >= 24
