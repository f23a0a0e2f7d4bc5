WITH {{bronze_records}},
{{parsed}}
SELECT
    event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login,
    count(*) OVER (PARTITION BY event_id) AS copies
FROM parsed ANTI JOIN silver_events USING (event_id)
WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY emitted_at, record_id) = 1
