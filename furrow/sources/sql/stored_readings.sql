SELECT 'temperature_humidity' AS topic, * FROM stored_air
UNION ALL BY NAME SELECT 'co2' AS topic, * FROM stored_co2
UNION ALL BY NAME SELECT 'soil_moisture' AS topic, * FROM stored_soil
