WITH watermarks AS (
    SELECT topic, batch_no,
           max(max(event_time)) OVER (
               PARTITION BY topic ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) - INTERVAL 5 MINUTE AS watermark
    FROM accepted_readings
    GROUP BY topic, batch_no
)
SELECT topic, batch_no, watermark,
       count(*) AS readings,
       count(*) FILTER (event_time < watermark) AS late_readings,
       count(*) FILTER (window_end <= watermark) AS closed_hour_readings,
       min(event_time) AS oldest_event_time
FROM accepted_readings JOIN watermarks USING (topic, batch_no)
GROUP BY ALL
