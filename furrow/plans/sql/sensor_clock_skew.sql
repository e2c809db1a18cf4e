SELECT topic, sensor_id, len(skews) AS messages, skews[1] AS min_skew_us,
       skews[(len(skews) + 1) // 2] AS median_skew_us, skews[-1] AS max_skew_us,
       abs(median_skew_us) > 300000000 AS clock_wrong
FROM (
    SELECT topic, sensor_id, list_sort(list(epoch_us(device_time) - epoch_us(record_time))) AS skews
    FROM accepted_readings
    WHERE device_time IS NOT NULL
    GROUP BY ALL
)
