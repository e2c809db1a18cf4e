SELECT msg_partition, msg_offset, outcome, sensor_id, event_time, soil_moisture
FROM checked_messages
WHERE topic = 'soil_moisture'
