WITH {{silver}},
{{bronze_records}},
{{parsed}},
latest AS (
    SELECT
        event_id,
        record_id,
        CASE WHEN json_type(doc, '$.payload.action') = 'VARCHAR' THEN doc ->> '$.payload.action' END AS action
    FROM parsed
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY emitted_at DESC, record_id DESC) = 1
)
SELECT event_id, event_type, loaded_at, record_id IS NOT NULL AS matched, action
FROM silver LEFT JOIN latest USING (event_id)
