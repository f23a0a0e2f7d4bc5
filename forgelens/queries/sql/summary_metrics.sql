WITH {{totals}},
metrics AS (
    SELECT unnest([
        {name: 'Total Events', value: total_events, whole: NULL},
        {name: 'Distinct Actors', value: distinct_actors, whole: NULL},
        {name: 'Distinct Repositories', value: distinct_repos, whole: NULL},
        {name: 'Create Events', value: create_events, whole: NULL},
        {name: 'Bot Actors (Distinct)', value: bot_actors, whole: distinct_actors},
        {name: 'Bot Events (Total)', value: bot_events, whole: total_events},
        {name: 'Org Actors (Distinct)', value: org_actors, whole: distinct_actors},
        {name: 'Org Events (Total)', value: org_events, whole: total_events}
    ], recursive := true)
    FROM totals
)
SELECT
    name AS metric_name,
    value,
    (20000 * value + whole) // nullif(2 * whole, 0) / 100.0 AS percentage,
    TIMESTAMP '2024-04-02' AS last_updated
FROM metrics
