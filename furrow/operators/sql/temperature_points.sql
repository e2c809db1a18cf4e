SELECT sensor_id, event_time, max(temperature) AS temperature FROM stored_air WHERE plausible GROUP BY ALL
