WITH {{silver}}
SELECT
    *,
    created_at::DATE AS event_date,
    count(*) OVER (PARTITION BY event_id) AS copies,
    count(DISTINCT (event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login))
        OVER (PARTITION BY event_id) AS versions
FROM silver
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY event_id
    ORDER BY loaded_at, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login
) = 1
