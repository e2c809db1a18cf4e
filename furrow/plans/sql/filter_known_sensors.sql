SELECT topic, msg_partition, msg_offset, sensor_id, payload_text FROM checked_messages WHERE outcome <> 'unknown_sensor'
