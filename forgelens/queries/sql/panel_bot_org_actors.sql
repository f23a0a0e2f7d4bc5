WITH {{totals}}
SELECT metric_name, value, (20000 * value + distinct_actors) // nullif(2 * distinct_actors, 0) / 100.0 AS percentage
FROM (
    SELECT
        unnest(['Bot Actors (Distinct)', 'Org Actors (Distinct)']) AS metric_name,
        unnest([bot_actors, org_actors]) AS value,
        distinct_actors
    FROM totals
)
