SELECT * REPLACE (make_timestamp(epoch_us(event_time)) AS event_time),
       coalesce(isfinite(co2) AND co2 BETWEEN 0 AND 10000, false) AS plausible
FROM co2_history
