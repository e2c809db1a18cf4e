SELECT topic, sent_id, coalesce(sensor_id, 'Unknown') AS sensor_id,
       count(*) AS messages, min(record_time) AS first_seen, max(record_time) AS last_seen
FROM all_messages LEFT JOIN known_sensors ON wire_id = sent_id
GROUP BY ALL
