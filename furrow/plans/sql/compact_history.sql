SELECT * EXCLUDE (plausible), event_time::DATE AS event_date, count(*) AS copies FROM stored_air GROUP BY ALL
