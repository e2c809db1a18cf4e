SELECT topic, msg_partition, msg_offset, record_time, outcome AS reject_reason, payload_text
FROM checked_messages
WHERE outcome <> 'ok'
