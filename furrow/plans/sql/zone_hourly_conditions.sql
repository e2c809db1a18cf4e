SELECT zone_code, window_start, count(DISTINCT sensor_id) AS sensors,
       avg(t) AS avg_temperature, avg(h) AS avg_humidity, avg(c) AS avg_co2, avg(s) AS avg_soil_moisture
FROM (
    SELECT sensor_id, window_start,
           CASE WHEN temperature BETWEEN -40 AND 60 THEN temperature END AS t,
           CASE WHEN humidity BETWEEN 0 AND 100 THEN humidity END AS h,
           CASE WHEN co2 BETWEEN 0 AND 10000 THEN co2 END AS c,
           CASE WHEN soil_moisture BETWEEN 0 AND 100 THEN soil_moisture END AS s
    FROM accepted_readings
)
JOIN (SELECT DISTINCT sensor_id, zone_code FROM registry_listings WHERE zone_code IS NOT NULL) USING (sensor_id)
WHERE coalesce(t, h, c, s) IS NOT NULL
GROUP BY ALL
