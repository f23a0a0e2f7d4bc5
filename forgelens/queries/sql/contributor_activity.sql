WITH {{silver}}
SELECT
    actor_id,
    first(actor_login ORDER BY created_at DESC NULLS LAST, actor_login) FILTER (actor_login IS NOT NULL) AS actor_login,
    count(*) AS event_count,
    count(DISTINCT repo_id) AS repositories,
    count(DISTINCT created_at::DATE) AS active_days,
    min(created_at) AS first_seen,
    max(created_at) AS last_seen,
    first(event_type ORDER BY of_type DESC, event_type) FILTER (event_type IS NOT NULL) AS top_event_type,
    count(*) FILTER (actor_login LIKE '%bot%') > 0 AS is_bot,
    count(org_id) > 0 AS is_org
FROM (SELECT *, count(*) OVER (PARTITION BY actor_id, event_type) AS of_type FROM silver)
WHERE actor_id IS NOT NULL
GROUP BY actor_id
