SELECT (entry ->> 'id')::BIGINT AS zone_code,
       entry ->> 'nombre' AS zone_name,
       (sensor ->> 'id')::BIGINT AS sensor_code,
       sensor ->> 'nombre' AS sensor_id,
       (sensor ->> 'latitud')::DOUBLE AS latitude,
       (sensor ->> 'longitud')::DOUBLE AS longitude,
       sensor ->> 'tipo' AS sensor_type
FROM (
    SELECT entry, unnest(json_extract(entry, '$.sensores[*]')) AS sensor
    FROM (SELECT unnest(zones) AS entry FROM registry_documents)
)
