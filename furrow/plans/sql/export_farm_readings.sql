WITH owners AS (
    SELECT DISTINCT doc_id, (entry ->> 'id')::BIGINT AS zone_code
    FROM (SELECT doc_id, unnest(zones) AS entry FROM registry_documents)
    WHERE json_array_length(entry, '$.sensores') > 0
), lines AS (
    SELECT *, CASE topic WHEN 'co2' THEN [co2] WHEN 'soil_moisture' THEN [soil_moisture]
                         ELSE [temperature, humidity] END AS measures
    FROM stored_readings LEFT JOIN owners USING (zone_code)
)
SELECT doc_id, topic, count(*) AS row_count, count(DISTINCT sensor_id) AS sensors,
       min(event_time) AS first_time, max(event_time) AS last_time,
       sum(len([x FOR x IN measures IF x IS NULL]))::BIGINT AS null_values,
       sum(len([x FOR x IN measures IF NOT isfinite(x)]))::BIGINT AS nonfinite_values
FROM lines
GROUP BY doc_id, topic
