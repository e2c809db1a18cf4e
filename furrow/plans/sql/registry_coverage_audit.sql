WITH listed AS (
    SELECT sensor_id, count(*) AS listings, count(DISTINCT zone_code) AS zones, min(sensor_type) AS sensor_type
    FROM registry_listings
    WHERE sensor_id IS NOT NULL
    GROUP BY ALL
), heard AS (
    SELECT sensor_id, count(*) AS readings,
           list(DISTINCT CASE topic WHEN 'co2' THEN 'CO2'
                                    WHEN 'soil_moisture' THEN 'SoilMoisture'
                                    ELSE 'TemperatureHumidity' END) AS heard_as
    FROM accepted_readings
    GROUP BY ALL
)
SELECT sensor_id, coalesce(listings, 0) AS listings, coalesce(zones, 0) AS zones, coalesce(readings, 0) AS readings,
       CASE WHEN wire_id IS NULL THEN 'not_known'
            WHEN listed.listings IS NULL THEN 'unlisted'
            WHEN listed.listings > 1 THEN 'listed_repeatedly'
            WHEN heard.readings IS NULL THEN 'silent'
            WHEN sensor_type IS NULL OR heard_as <> [sensor_type] THEN 'wrong_type'
            ELSE 'ok' END AS status
FROM known_sensors FULL JOIN listed USING (sensor_id) LEFT JOIN heard USING (sensor_id)
