SELECT DISTINCT sensor_id, event_time, soil_moisture FROM accepted_readings WHERE topic = 'soil_moisture'
