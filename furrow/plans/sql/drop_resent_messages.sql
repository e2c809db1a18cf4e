SELECT payload_text, sensor_id, min(record_time) AS event_time, max(record_time) AS last_sent,
       temperature, humidity, count(*) AS copies
FROM accepted_readings
WHERE topic = 'temperature_humidity'
GROUP BY payload, payload_text, sensor_id, temperature, humidity
