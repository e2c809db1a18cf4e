WITH located AS (
    SELECT *
    FROM accepted_readings
    LEFT JOIN (SELECT sensor_id, min(zone_code) AS zone_code FROM registry_listings GROUP BY ALL) USING (sensor_id)
)
SELECT dry.msg_partition, dry.msg_offset, dry.sensor_id, dry.zone_code, dry.event_time, dry.soil_moisture,
       count(air.temperature) AS air_readings, max(air.temperature) AS max_temperature
FROM (SELECT * FROM located WHERE soil_moisture >= 0 AND soil_moisture < 20) AS dry
LEFT JOIN (SELECT * FROM located WHERE temperature BETWEEN -40 AND 60) AS air
       ON air.zone_code = dry.zone_code
      AND air.event_time BETWEEN dry.event_time - INTERVAL 30 MINUTE AND dry.event_time
GROUP BY ALL
