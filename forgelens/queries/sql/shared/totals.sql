totals AS (
    SELECT
        count(event_id) AS total_events,
        count(DISTINCT actor_id) AS distinct_actors,
        count(DISTINCT repo_id) AS distinct_repos,
        count(repo_id) FILTER (event_type = 'CreateEvent') AS create_events,
        count(DISTINCT actor_id) FILTER (actor_login LIKE '%bot%') AS bot_actors,
        count(actor_id) FILTER (actor_login LIKE '%bot%') AS bot_events,
        count(DISTINCT actor_id) FILTER (org_id IS NOT NULL) AS org_actors,
        count(actor_id) FILTER (org_id IS NOT NULL) AS org_events
    FROM silver_events
)
