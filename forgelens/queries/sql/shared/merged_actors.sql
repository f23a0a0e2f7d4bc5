merged_actors AS (
    SELECT
        actor_login,
        coalesce(event_count, 0) + coalesce(added, 0) AS event_count,
        CASE WHEN added > 0 THEN TIMESTAMP '2024-04-02' ELSE timezone('UTC', last_updated) END AS last_updated,
        sum(coalesce(event_count, 0) + coalesce(added, 0)) OVER () AS total
    FROM carried_actor_counts
    FULL JOIN (
        SELECT actor_login, count(*) AS added
        FROM silver
        WHERE created_at > (SELECT cursor_time FROM cursors WHERE table_name = 'top_actors')
        GROUP BY actor_login
    ) USING (actor_login)
)
