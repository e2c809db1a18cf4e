SELECT CASE grouping(zone_code, sensor_id, event_date)
           WHEN 0 THEN 'day' WHEN 1 THEN 'sensor' WHEN 3 THEN 'zone' ELSE 'fleet' END AS level,
       zone_code, sensor_id, event_date, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       min(temperature) AS min_temperature, avg(temperature) AS avg_temperature, max(temperature) AS max_temperature
FROM (SELECT *, event_time::DATE AS event_date FROM stored_air WHERE plausible)
GROUP BY ROLLUP (zone_code, sensor_id, event_date)
HAVING count(*) > 0
