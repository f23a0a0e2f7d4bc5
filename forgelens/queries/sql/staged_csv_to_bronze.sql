SELECT record_id, timezone('UTC', emitted_at) AS emitted_at, _airbyte_data
FROM bronze_events
