SELECT *, sum(unknown_in_batch) OVER (ORDER BY batch_no)::BIGINT AS unknown_total
FROM (
    SELECT batch_no, count(*) AS messages, count(*) FILTER (outcome = 'unknown_sensor') AS unknown_in_batch
    FROM checked_messages
    WHERE topic = 'temperature_humidity'
    GROUP BY ALL
)
