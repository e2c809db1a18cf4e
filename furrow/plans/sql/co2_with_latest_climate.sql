WITH air AS (
    SELECT *
    FROM stored_air
    WHERE plausible AND zone_code IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone_code, event_time ORDER BY sensor_id, temperature DESC, humidity DESC NULLS LAST
    ) = 1
)
SELECT sensor_id, event_time, zone_code, co2, found.sensor_id AS climate_sensor_id,
       found.event_time AS climate_time, found.temperature AS temperature, found.humidity AS humidity
FROM (
    SELECT gas.*, CASE WHEN air.event_time >= gas.event_time - INTERVAL 1 HOUR THEN air END AS found
    FROM stored_co2 AS gas ASOF LEFT JOIN air ON gas.zone_code = air.zone_code AND gas.event_time >= air.event_time
)
