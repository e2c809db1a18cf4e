SELECT sensor_id, event_time, soil_moisture, zone_code, zone_name, latitude, longitude, sensor_type
FROM zoned_readings
WHERE topic = 'soil_moisture'
