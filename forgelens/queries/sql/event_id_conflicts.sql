WITH repeated AS (
    SELECT
        count(DISTINCT [event_type]) > 1 AS event_type,
        count(DISTINCT [created_at]) > 1 AS created_at,
        count(DISTINCT [actor_id]) > 1 AS actor_id,
        count(DISTINCT [actor_login]) > 1 AS actor_login,
        count(DISTINCT [repo_id]) > 1 AS repo_id,
        count(DISTINCT [repo_name]) > 1 AS repo_name,
        count(DISTINCT [org_id]) > 1 AS org_id,
        count(DISTINCT [org_login]) > 1 AS org_login
    FROM silver_events
    WHERE event_id IS NOT NULL
    GROUP BY event_id
    HAVING count(*) > 1
)
SELECT
    unnest([
        {column_name: 'event_type', conflicting_ids: count(*) FILTER (event_type)},
        {column_name: 'created_at', conflicting_ids: count(*) FILTER (created_at)},
        {column_name: 'actor_id', conflicting_ids: count(*) FILTER (actor_id)},
        {column_name: 'actor_login', conflicting_ids: count(*) FILTER (actor_login)},
        {column_name: 'repo_id', conflicting_ids: count(*) FILTER (repo_id)},
        {column_name: 'repo_name', conflicting_ids: count(*) FILTER (repo_name)},
        {column_name: 'org_id', conflicting_ids: count(*) FILTER (org_id)},
        {column_name: 'org_login', conflicting_ids: count(*) FILTER (org_login)}
    ], recursive := true),
    count(*) AS repeated_ids
FROM repeated
