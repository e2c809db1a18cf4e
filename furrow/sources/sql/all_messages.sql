SELECT topic, msg_partition, msg_offset, batch_no, payload,
       make_timestamp(epoch_us(record_time)) AS record_time,
       decode(payload, 'replace') AS payload_text,
       coalesce(split_part(payload_text, ',', 1), '') AS sent_id,
       string_split(nullif(rtrim(payload_text, ','), ''), ',') AS fields
FROM (
    SELECT 'temperature_humidity' AS topic, * FROM temperature_humidity_messages
    UNION ALL SELECT 'co2', * FROM co2_messages
    UNION ALL SELECT 'soil_moisture', * FROM soil_moisture_messages
)
