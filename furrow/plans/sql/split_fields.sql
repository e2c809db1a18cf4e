SELECT topic, msg_partition, msg_offset,
       fields[1] AS id_text,
       CASE topic WHEN 'temperature_humidity' THEN fields[2] END AS temperature_text,
       CASE topic WHEN 'temperature_humidity' THEN fields[3] END AS humidity_text,
       fields[-1] AS time_text,
       CASE topic WHEN 'co2' THEN fields[2] END AS co2_text,
       CASE topic WHEN 'soil_moisture' THEN fields[2] END AS soil_moisture_text
FROM all_messages
WHERE len(fields) = if(topic = 'temperature_humidity', 4, 3)
