WITH {{bronze_records}},
{{parsed}},
levels AS (
    SELECT
        record_id,
        CASE WHEN json_type(doc, '$.type') = 'VARCHAR' THEN event_type END AS event_type,
        unnest(['', 'payload.']) AS prefix,
        unnest([doc::JSON, doc -> '$.payload']) AS part
    FROM parsed
),
fields AS (
    SELECT record_id, event_type, prefix || entry.key AS field, arg_max(entry.type, entry.id) AS type
    FROM (FROM levels WHERE json_type(part) = 'OBJECT'), json_each(part) entry
    GROUP BY record_id, event_type, prefix, entry.key
)
SELECT
    event_type,
    field,
    CASE WHEN type = 'VARCHAR' THEN 'string'
         WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
         ELSE lower(type) END AS kind,
    count(*) AS records
FROM fields
GROUP BY ALL
