WITH {{bronze_records}},
{{parsed}}
SELECT event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login
FROM parsed ANTI JOIN silver_events USING (event_id)
WHERE text IS NOT NULL
