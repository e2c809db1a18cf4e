SELECT topic, sensor_id, event_time, temperature, humidity, co2, soil_moisture FROM accepted_readings
