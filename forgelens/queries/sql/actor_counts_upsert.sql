WITH {{silver}},
{{cursors}},
entries AS (
    SELECT actor_login, event_count, 0 AS added, timezone('UTC', last_updated) AS last_updated
    FROM carried_actor_counts
    UNION ALL
    SELECT actor_login, 1, 1, NULL
    FROM silver
    WHERE created_at > (SELECT cursor_time FROM cursors WHERE table_name = 'top_actors')
)
SELECT
    actor_login,
    sum(event_count)::BIGINT AS event_count,
    sum(added)::BIGINT AS added,
    CASE WHEN sum(added) > 0 THEN TIMESTAMP '2024-04-02' ELSE max(last_updated) END AS last_updated
FROM entries
GROUP BY actor_login
