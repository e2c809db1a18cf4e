WITH batches AS (
    SELECT topic, batch_no,
           max(max(event_time)) OVER (
               PARTITION BY topic ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING
           ) AS newest_obeyed
    FROM checked_messages
    GROUP BY topic, batch_no
), choices AS (
    SELECT *, unnest([0, 5, 30, 120, 720, 1440]) AS lateness_minutes FROM batches
)
SELECT topic, lateness_minutes, count(event_time) AS readings,
       count(*) FILTER (window_end <= newest_obeyed - to_minutes(lateness_minutes)) AS dropped,
       dropped / nullif(readings, 0) AS dropped_share
FROM choices LEFT JOIN accepted_readings USING (topic, batch_no)
GROUP BY topic, lateness_minutes
