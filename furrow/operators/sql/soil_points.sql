SELECT sensor_id, event_time, max(soil_moisture) AS soil_moisture FROM stored_soil WHERE plausible GROUP BY ALL
