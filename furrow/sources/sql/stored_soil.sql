SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
       coalesce(isfinite(soil_moisture) AND soil_moisture BETWEEN 0 AND 100, false) AS plausible
FROM soil_moisture_history
