WITH listed AS (
    SELECT sensor_id,
           list(struct_pack(zone_code, zone_name, latitude, longitude, sensor_type)
                ORDER BY zone_code, zone_name, latitude, longitude, sensor_type) AS choices
    FROM registry_listings
    GROUP BY ALL
)
SELECT sensor_id, event_time, temperature, humidity, unnest(if(changed, choices[1], held)), changed
FROM (
    SELECT *, struct_pack(zone_code, zone_name, latitude, longitude, sensor_type) AS held,
           coalesce(NOT list_contains(choices, held), false) AS changed
    FROM stored_air LEFT JOIN listed USING (sensor_id)
)
