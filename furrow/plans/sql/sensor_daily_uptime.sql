WITH dates AS (
    SELECT event_time::DATE AS event_date, count(DISTINCT hour(event_time))::INT AS fleet_hours
    FROM stored_air
    GROUP BY ALL
), expected AS (
    SELECT sensor_id, unnest((SELECT list(dates) FROM dates), recursive := true)
    FROM (SELECT DISTINCT sensor_id FROM stored_air)
)
SELECT expected.sensor_id, event_date, fleet_hours,
       count(DISTINCT hour(event_time))::INT AS hours_heard,
       count(DISTINCT hour(event_time)) FILTER (plausible)::INT AS hours_usable,
       hours_usable / fleet_hours AS uptime
FROM expected LEFT JOIN stored_air ON stored_air.sensor_id = expected.sensor_id AND event_time::DATE = event_date
GROUP BY expected.sensor_id, event_date, fleet_hours
