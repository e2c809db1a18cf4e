SELECT * FROM accepted_readings LEFT JOIN registry_listings USING (sensor_id)
