SELECT topic, field_count::INT AS field_count, field_no::INT AS field_no,
       count(*) AS messages,
       count(*) FILTER (field = '') AS empty_fields,
       count(as_number) AS number_fields,
       count(as_time) AS time_fields,
       count(*) FILTER (field <> '' AND as_number IS NULL AND as_time IS NULL) AS other_fields,
       max(length(field))::INT AS max_length
FROM parsed_fields
GROUP BY ALL
