SELECT msg_partition, msg_offset, payload_text, record_time
FROM all_messages
WHERE topic = 'temperature_humidity' AND batch_no > 0
