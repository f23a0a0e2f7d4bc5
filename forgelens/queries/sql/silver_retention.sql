WITH {{silver}},
{{bronze_records}},
{{parsed}},
events AS (
    SELECT event_type, actor_login, repo_name, created_at, created_at < TIMESTAMP '2024-02-24' AS has_expired
    FROM silver
    UNION ALL
    SELECT event_type, actor_login, repo_name, created_at, false
    FROM parsed ANTI JOIN silver_events USING (event_id)
)
SELECT counter, item, count(*) AS event_count, count(*) FILTER (has_expired) AS expired
FROM (
    SELECT
        unnest(['event_type', 'actor_login', 'repo_name']) AS counter,
        unnest([event_type, actor_login, repo_name]) AS item,
        has_expired
    FROM events
    WHERE created_at > TIMESTAMP '1970-01-01'
)
GROUP BY counter, item
