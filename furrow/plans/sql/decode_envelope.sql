SELECT topic, msg_partition, msg_offset, payload_text, record_time FROM all_messages
