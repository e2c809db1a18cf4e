SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
       coalesce(isfinite(temperature) AND temperature BETWEEN -40 AND 60, false) AS plausible
FROM temperature_humidity_history
