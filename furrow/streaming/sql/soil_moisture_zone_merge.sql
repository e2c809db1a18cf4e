SELECT sensor_id, event_time, soil_moisture, zone_code, zone_name, latitude, longitude, sensor_type
FROM (SELECT * FROM zoned_readings WHERE topic = 'soil_moisture' UNION ALL BY NAME SELECT * FROM stored_soil)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_time
    ORDER BY batch_no DESC NULLS LAST, soil_moisture DESC NULLS LAST,
             zone_code, zone_name, latitude, longitude, sensor_type
) = 1
