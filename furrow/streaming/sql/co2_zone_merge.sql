SELECT sensor_id, event_time, co2, zone_code, zone_name, latitude, longitude, sensor_type
FROM (SELECT * FROM zoned_readings WHERE topic = 'co2' UNION ALL BY NAME SELECT * FROM stored_co2)
QUALIFY row_number() OVER (
    PARTITION BY sensor_id, event_time
    ORDER BY batch_no DESC NULLS LAST, co2 DESC NULLS LAST,
             zone_code, zone_name, latitude, longitude, sensor_type
) = 1
