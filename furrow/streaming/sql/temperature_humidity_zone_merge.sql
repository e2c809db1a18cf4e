SELECT sensor_id, event_time, temperature, humidity, zone_code, zone_name, latitude, longitude, sensor_type
FROM (SELECT * FROM zoned_readings WHERE topic = 'temperature_humidity' UNION ALL BY NAME SELECT * FROM stored_air)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_time
    ORDER BY batch_no DESC NULLS LAST, temperature DESC NULLS LAST, humidity DESC NULLS LAST,
             zone_code, zone_name, latitude, longitude, sensor_type
) = 1
