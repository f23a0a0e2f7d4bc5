WITH {{bronze_records}},
{{parsed}},
classes AS (
    SELECT
        emitted_at::DATE AS emitted_date,
        CASE
            WHEN text IS NULL THEN 'null_payload'
            WHEN event_id IS NULL THEN 'no_id'
            WHEN event_id IN (SELECT event_id FROM silver_events) THEN 'already_stored'
            WHEN row_number() OVER (PARTITION BY event_id ORDER BY emitted_at, record_id) > 1 THEN 'repeated'
            ELSE 'new_events'
        END AS class
    FROM parsed
)
SELECT
    emitted_date,
    count(*) AS delivered,
    count(*) FILTER (class = 'null_payload') AS null_payload,
    count(*) FILTER (class = 'no_id') AS no_id,
    count(*) FILTER (class = 'already_stored') AS already_stored,
    count(*) FILTER (class = 'repeated') AS repeated,
    count(*) FILTER (class = 'new_events') AS new_events
FROM classes
GROUP BY emitted_date
