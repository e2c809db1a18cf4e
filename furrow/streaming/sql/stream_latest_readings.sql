SELECT topic, sensor_id, event_time, temperature, humidity, co2, soil_moisture,
       count(*) OVER (PARTITION BY topic, sensor_id) AS readings
FROM accepted_readings
QUALIFY row_number() OVER (
    PARTITION BY topic, sensor_id ORDER BY event_time DESC, record_time DESC, msg_partition DESC, msg_offset DESC
) = 1
