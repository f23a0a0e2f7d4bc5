silver AS (
    SELECT * REPLACE (timezone('UTC', created_at) AS created_at, timezone('UTC', loaded_at) AS loaded_at)
    FROM silver_events
)
