SELECT topic, sensor_id, make_timestamp(epoch_us(read_time)) AS event_time, first_measure,
       CASE topic WHEN 'temperature_humidity' THEN second_measure END AS second_measure
FROM encoded_readings JOIN known_sensors USING (wire_id)
WHERE NOT contains(wire_id, ',')
