SELECT msg_partition, msg_offset, outcome, sensor_id, event_time, co2 FROM checked_messages WHERE topic = 'co2'
