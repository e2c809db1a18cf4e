WITH handled AS (
    SELECT sensor_id, event_time, max(co2) AS co2, batch_no
    FROM accepted_readings
    WHERE co2 BETWEEN 0 AND 10000
    GROUP BY sensor_id, event_time, batch_no
    QUALIFY coalesce(event_time > max(event_time) OVER (
        PARTITION BY sensor_id ORDER BY batch_no RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true)
)
SELECT sensor_id, event_time, if(co2 > 1000, 'raised', 'cleared') AS alarm, co2, batch_no
FROM handled
WHERE co2 NOT BETWEEN 800 AND 1000
QUALIFY (co2 > 1000) <> lag(co2 > 1000, 1, false) OVER (PARTITION BY sensor_id ORDER BY event_time)
