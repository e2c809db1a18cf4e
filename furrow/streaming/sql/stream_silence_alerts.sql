WITH arrivals AS (
    SELECT batch_no, sensor_id, max(event_time) AS newest
    FROM accepted_readings
    WHERE topic = 'temperature_humidity'
    GROUP BY ALL
), states AS (
    SELECT delivery.batch_no, sensor_id, max(newest) AS last_seen,
           max(max(newest)) OVER (PARTITION BY delivery.batch_no) AS stream_time,
           last_seen < stream_time - INTERVAL 2 HOUR AS silent
    FROM (SELECT DISTINCT batch_no FROM arrivals) AS delivery JOIN arrivals ON arrivals.batch_no <= delivery.batch_no
    GROUP BY delivery.batch_no, sensor_id
)
SELECT batch_no, sensor_id, if(silent, 'silent', 'recovered') AS alert, last_seen, stream_time
FROM states
QUALIFY silent <> lag(silent, 1, false) OVER (PARTITION BY sensor_id ORDER BY batch_no)
