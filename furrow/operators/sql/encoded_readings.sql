-- DuckDB prints the same shortest digits, but switches to an exponent at other magnitudes.
WITH printed AS (
    SELECT DISTINCT value::VARCHAR AS plain, value
    FROM (SELECT unnest([first_measure, second_measure]) AS value FROM outgoing_readings)
), numbers AS (
    SELECT plain,
           trim(regexp_replace(split_part(plain, 'e', 1), '\D', '', 'g'), '0') AS digits,
           CASE WHEN plain LIKE '%e%' THEN TRY_CAST(split_part(plain, 'e', 2) AS INT)
                WHEN abs(value) < 1 THEN -1 - length(regexp_extract(plain, '\.(0*)', 1))
                ELSE length(regexp_extract(plain, '\d+')) - 1 END AS exponent,
           CASE WHEN isnan(value) THEN 'NaN'
                WHEN isinf(value) THEN replace(plain, 'inf', 'Infinity')
                WHEN value = 0 OR (abs(value) >= 0.001 AND abs(value) < 1e7) THEN plain
                ELSE if(value < 0, '-', '') || digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0')
                     || 'E' || exponent END AS number_text
    FROM printed
)
SELECT *
FROM (
    SELECT reading.*,
           wire_id || ',' || a.number_text || if(topic = 'temperature_humidity', ',' || b.number_text, '') || ','
           || regexp_replace(strftime(make_timestamp(epoch_us(read_time)), '%Y-%m-%d %H:%M:%S.%f'), '0{1,5}$', '')
           AS payload_text
    FROM outgoing_readings AS reading
    LEFT JOIN numbers AS a ON a.plain = first_measure::VARCHAR
    LEFT JOIN numbers AS b ON b.plain = second_measure::VARCHAR
    WHERE topic IN ('temperature_humidity', 'co2', 'soil_moisture')
)
WHERE payload_text IS NOT NULL
