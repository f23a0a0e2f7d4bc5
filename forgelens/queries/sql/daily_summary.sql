WITH {{silver}}
SELECT
    created_at::DATE AS event_date,
    count(event_id) AS total_events,
    count(DISTINCT actor_id) AS distinct_actors,
    count(DISTINCT repo_id) AS distinct_repos,
    count(DISTINCT actor_id) FILTER (created_at = first_seen) AS new_actors,
    count(actor_id) FILTER (actor_login LIKE '%bot%') AS bot_events,
    count(actor_id) FILTER (org_id IS NOT NULL) AS org_events
FROM (SELECT *, min(created_at) OVER (PARTITION BY actor_id) AS first_seen FROM silver)
WHERE created_at IS NOT NULL
GROUP BY event_date
