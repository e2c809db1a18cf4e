SELECT msg_partition, msg_offset, outcome, sensor_id, event_time, temperature, humidity
FROM checked_messages
WHERE topic = 'temperature_humidity'
