WITH parsed AS (
    SELECT topic, msg_partition, msg_offset,
           max(as_number) FILTER (field_no = 2) AS second_field,
           max(as_number) FILTER (field_no = 3) AS third_field,
           max(as_time) FILTER (field_no = field_count) AS device_time
    FROM parsed_fields
    GROUP BY ALL
), judged AS (
    SELECT *, topic = 'temperature_humidity' AS is_air,
           CASE WHEN sensor_id IS NULL THEN 'unknown_sensor'
                WHEN len(fields) <> if(is_air, 4, 3) THEN 'bad_arity'
                WHEN second_field IS NULL OR (is_air AND third_field IS NULL) THEN 'bad_number'
                WHEN NOT is_air AND device_time IS NULL THEN 'bad_timestamp'
                ELSE 'ok' END AS outcome
    FROM all_messages
    LEFT JOIN parsed USING (topic, msg_partition, msg_offset)
    LEFT JOIN known_sensors ON wire_id = fields[1]
)
SELECT topic, msg_partition, msg_offset, batch_no, record_time, payload, payload_text, sent_id, fields,
       second_field, third_field, device_time, outcome,
       coalesce(sensor_id, 'Unknown') AS sensor_id,
       CASE WHEN outcome = 'ok' THEN if(is_air, record_time, device_time) END AS event_time,
       CASE WHEN outcome = 'ok' AND is_air THEN second_field END AS temperature,
       CASE WHEN outcome = 'ok' AND is_air THEN third_field END AS humidity,
       CASE WHEN outcome = 'ok' AND topic = 'co2' THEN second_field END AS co2,
       CASE WHEN outcome = 'ok' AND topic = 'soil_moisture' THEN second_field END AS soil_moisture
FROM judged
