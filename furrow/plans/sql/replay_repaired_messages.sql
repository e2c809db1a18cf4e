SELECT msg_partition, msg_offset, sent_id, known.sensor_id, record_time AS event_time,
       second_field AS temperature, third_field AS humidity
FROM checked_messages
JOIN known_sensors AS known ON wire_id = translate(
    regexp_replace(sent_id, '^[\x00-\x20\x{FEFF}]+|[\x00-\x20\x{FEFF}]+$', '', 'g'),
    'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
)
WHERE topic = 'temperature_humidity' AND outcome = 'unknown_sensor'
  AND len(fields) = 4 AND second_field IS NOT NULL AND third_field IS NOT NULL
