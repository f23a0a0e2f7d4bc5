pauses AS (
    SELECT
        *,
        coalesce(created_at - lag(created_at) OVER (PARTITION BY actor_id ORDER BY created_at) > INTERVAL 30 MINUTE, true) AS opens
    FROM silver
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
sessions AS (
    SELECT
        actor_id,
        session_no,
        min(created_at) AS started_at,
        max(created_at) AS ended_at,
        count(*) AS event_count,
        count(DISTINCT repo_id) AS repositories
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY actor_id ORDER BY created_at) AS session_no FROM pauses)
    GROUP BY actor_id, session_no
)
