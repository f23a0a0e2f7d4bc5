records AS (
    SELECT record_id, timezone('UTC', emitted_at) AS emitted_at, _airbyte_data AS text
    FROM bronze_events
)
