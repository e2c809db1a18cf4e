SELECT sensor_id, event_time, co2, zone_code, zone_name, latitude, longitude, sensor_type
FROM zoned_readings
WHERE topic = 'co2'
