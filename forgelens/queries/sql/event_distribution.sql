WITH {{silver}},
{{cursors}},
{{merged_types}}
SELECT
    event_type,
    event_count,
    CASE WHEN event_type IS NOT NULL THEN (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 END AS percentage,
    last_updated
FROM merged_types
