SELECT topic, wire_id AS msg_key, payload_text FROM encoded_readings
