SELECT topic, msg_partition, msg_offset, as_time AS device_time
FROM all_messages
LEFT JOIN (
    SELECT * FROM parsed_fields WHERE field_no = if(topic = 'temperature_humidity', 4, 3)
) USING (topic, msg_partition, msg_offset)
