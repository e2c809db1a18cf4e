SELECT event_date, row_number() OVER (PARTITION BY event_date ORDER BY median_moisture, zone_code)::INT AS dry_rank,
       zone_code, median_moisture, readings
FROM (
    SELECT event_time::DATE AS event_date, zone_code, count(*) AS readings,
           list_sort(list(soil_moisture))[(count(*) + 1) // 2] AS median_moisture
    FROM (
        SELECT DISTINCT zone_code, sensor_id, event_time, soil_moisture
        FROM stored_soil
        WHERE plausible AND zone_code IS NOT NULL
    )
    GROUP BY ALL
)
QUALIFY dry_rank <= 10
