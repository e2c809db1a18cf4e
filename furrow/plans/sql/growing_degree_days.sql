SELECT *, sum(degree_days) OVER (PARTITION BY zone_code ORDER BY event_date) AS total_degree_days
FROM (
    SELECT zone_code, event_time::DATE AS event_date,
           min(temperature) AS min_temperature, max(temperature) AS max_temperature,
           greatest((min(temperature) + max(temperature)) / 2 - 10, 0) AS degree_days
    FROM stored_air
    WHERE plausible AND zone_code IS NOT NULL
    GROUP BY ALL
)
