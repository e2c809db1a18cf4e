SELECT doc_id,
       coalesce(json_type(body) = 'OBJECT', false) AS readable,
       coalesce(json_extract(body, '$.zonas[*]'), []) AS zones
FROM (SELECT doc_id, CASE WHEN json_valid(json_text) THEN json_text END AS body FROM zone_registry)
