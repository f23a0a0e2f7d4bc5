WITH {{archive_records}},
{{parsed}}
SELECT date_trunc('hour', created_at) AS hour_start, event_type, count(DISTINCT event_id) AS event_count
FROM parsed
WHERE event_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
