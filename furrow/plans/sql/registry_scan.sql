SELECT doc_id,
       CASE WHEN NOT readable THEN 'unreadable' WHEN len(sizes) = 0 THEN 'empty' ELSE 'ok' END AS status,
       len(sizes) AS zones,
       len([size FOR size IN sizes IF size = 0]) AS empty_zones,
       coalesce(list_sum(sizes), 0)::BIGINT AS listings
FROM (
    SELECT doc_id, readable, [coalesce(json_array_length(entry, '$.sensores'), 0) FOR entry IN zones] AS sizes
    FROM registry_documents
)
