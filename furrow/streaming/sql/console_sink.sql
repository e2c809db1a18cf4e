SELECT window_start, window_end, count(*) AS readings, avg(co2) AS avg_co2
FROM accepted_readings
WHERE co2 BETWEEN 0 AND 10000
GROUP BY ALL
