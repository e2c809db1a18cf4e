SELECT sensor_id, event_time::DATE AS event_date, count(*) AS readings,
       avg(dew_point) AS avg_dew_point, avg(vpd) AS avg_vpd, max(vpd) AS max_vpd,
       count(*) FILTER (temperature - dew_point < 2) AS condensation_readings
FROM (
    SELECT *, 17.27 * temperature / (temperature + 237.3) AS a, a + ln(humidity / 100) AS g,
           237.3 * g / (17.27 - g) AS dew_point, 0.6108 * exp(a) * (1 - humidity / 100) AS vpd
    FROM (
        SELECT DISTINCT sensor_id, event_time, temperature, humidity
        FROM stored_air
        WHERE plausible AND isfinite(humidity) AND humidity > 0 AND humidity <= 100
    )
)
GROUP BY ALL
