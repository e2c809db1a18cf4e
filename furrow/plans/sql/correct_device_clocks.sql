WITH skews AS (
    SELECT *, epoch_us(event_time) - epoch_us(record_time) AS skew,
           quantile_disc(skew, 0.5) OVER (PARTITION BY topic, sensor_id) AS usual_skew
    FROM accepted_readings
    WHERE topic <> 'temperature_humidity'
)
SELECT topic, msg_partition, msg_offset, sensor_id, event_time,
       if(abs(skew - usual_skew) <= 300e6, event_time - to_microseconds(usual_skew), record_time) AS corrected_time,
       if(abs(skew - usual_skew) <= 300e6, 'median_offset', 'record_time') AS method
FROM skews
WHERE abs(skew) > 300e6
