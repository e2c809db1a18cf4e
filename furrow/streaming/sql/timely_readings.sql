-- The readings that an hourly aggregate with five minutes of lateness keeps.
WITH deliveries AS (
    SELECT topic, batch_no, max(event_time) - INTERVAL 5 MINUTE AS reached FROM checked_messages GROUP BY ALL
), watermarks AS (
    SELECT topic, batch_no,
           max(reached) OVER (
               PARTITION BY topic ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) AS obeyed_watermark,
           max(reached) OVER (PARTITION BY topic) AS final_watermark
    FROM deliveries
)
SELECT *
FROM accepted_readings JOIN watermarks USING (topic, batch_no)
WHERE obeyed_watermark IS NULL OR window_end > obeyed_watermark
