SELECT topic, msg_partition, msg_offset,
       CASE topic WHEN 'temperature_humidity' THEN second_field END AS temperature,
       CASE topic WHEN 'temperature_humidity' THEN third_field END AS humidity,
       CASE topic WHEN 'co2' THEN second_field END AS co2,
       CASE topic WHEN 'soil_moisture' THEN second_field END AS soil_moisture
FROM checked_messages
