-- One row per payload field. DuckDB cannot read hexadecimal floats, so they are not numbers here.
SELECT topic, msg_partition, msg_offset, field_count, field_no, field,
       CASE WHEN regexp_full_match(bare, '[+-]?NaN') THEN 'NaN'::DOUBLE
            WHEN regexp_full_match(bare, '[+-]?(Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[dDfF]?)')
            THEN TRY_CAST(rtrim(bare, 'dDfF') AS DOUBLE) END AS as_number,
       CASE WHEN regexp_full_match(bare, '\d{4}-\d\d?-\d\d? ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d{1,9})?')
                 AND NOT starts_with(bare, '0000')
            THEN try_strptime(split_part(bare, '.', 1), '%Y-%m-%d %H:%M:%S')
                 + to_microseconds(TRY_CAST(rpad(split_part(bare, '.', 2), 6, '0') AS BIGINT)) END AS as_time
FROM (
    SELECT *, regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS bare
    FROM (
        SELECT topic, msg_partition, msg_offset, len(fields) AS field_count,
               generate_subscripts(fields, 1) AS field_no, unnest(fields) AS field
        FROM all_messages
    )
)
