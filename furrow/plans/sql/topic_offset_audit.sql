SELECT topic, msg_partition,
       count(*) AS records,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       coalesce(sum(step - 1), 0)::BIGINT AS missing_offsets,
       count(*) FILTER (step > 1) AS holes,
       count(*) FILTER (record_time < latest) AS out_of_order,
       coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
       count(*) / sum(count(*)) OVER (PARTITION BY topic) AS topic_share
FROM (
    SELECT *, msg_offset - lag(msg_offset) OVER in_log AS step, max(record_time) OVER in_log AS latest
    FROM all_messages
    WINDOW in_log AS (PARTITION BY topic, msg_partition ORDER BY msg_offset)
)
GROUP BY topic, msg_partition
