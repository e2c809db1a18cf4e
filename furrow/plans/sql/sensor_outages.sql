WITH gaps AS (
    SELECT sensor_id, lag(event_time) OVER (PARTITION BY sensor_id ORDER BY event_time) AS gap_start,
           event_time AS gap_end, epoch_us(gap_end) - epoch_us(gap_start) AS gap
    FROM (SELECT DISTINCT sensor_id, event_time FROM stored_air)
), rhythm AS (
    SELECT sensor_id, list_sort(list(gap))[(count(*) + 1) // 2] AS usual FROM gaps WHERE gap IS NOT NULL GROUP BY ALL
)
SELECT sensor_id, gap_start, gap_end, gap / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM gaps JOIN rhythm USING (sensor_id)
WHERE gap > 3600000000 AND gap > 3 * usual
