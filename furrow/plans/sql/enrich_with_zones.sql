SELECT sensor_id, event_time, temperature, humidity, zone_code, zone_name, latitude, longitude, sensor_type
FROM zoned_readings
WHERE topic = 'temperature_humidity'
