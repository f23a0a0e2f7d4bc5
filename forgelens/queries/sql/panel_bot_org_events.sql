WITH {{totals}}
SELECT metric_name, value, (20000 * value + total_events) // nullif(2 * total_events, 0) / 100.0 AS percentage
FROM (
    SELECT
        unnest(['Bot Events (Total)', 'Org Events (Total)']) AS metric_name,
        unnest([bot_events, org_events]) AS value,
        total_events
    FROM totals
)
