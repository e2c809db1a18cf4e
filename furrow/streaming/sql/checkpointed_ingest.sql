SELECT msg_partition, msg_offset, sensor_id, event_time, temperature, humidity, if(batch_no < 3, 1, 2) AS run_no
FROM accepted_readings
WHERE topic = 'temperature_humidity'
