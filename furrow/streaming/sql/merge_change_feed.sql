WITH versions AS (
    SELECT NULL::INT AS batch_no, sensor_id, event_time, max(co2) AS co2 FROM stored_co2 GROUP BY sensor_id, event_time
    UNION ALL
    SELECT batch_no, sensor_id, event_time, max(co2) FROM accepted_readings WHERE topic = 'co2' GROUP BY ALL
)
SELECT batch_no, sensor_id, event_time, if(row_number() OVER in_order = 1, 'insert', 'update') AS change_type,
       lag(co2) OVER in_order AS old_co2, co2 AS new_co2
FROM versions
WINDOW in_order AS (PARTITION BY sensor_id, event_time ORDER BY batch_no NULLS FIRST)
QUALIFY batch_no IS NOT NULL AND old_co2 IS DISTINCT FROM new_co2
