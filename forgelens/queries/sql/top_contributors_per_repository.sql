WITH ranked AS (
    SELECT
        repo_id,
        row_number() OVER (PARTITION BY repo_id ORDER BY count(*) DESC, actor_id) AS rank,
        actor_id,
        count(*) AS event_count,
        sum(count(*)) OVER (PARTITION BY repo_id) AS total,
        count(*) OVER (PARTITION BY repo_id) AS contributors
    FROM silver_events
    WHERE repo_id IS NOT NULL AND actor_id IS NOT NULL
    GROUP BY repo_id, actor_id
)
SELECT
    repo_id,
    rank,
    actor_id,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_repo,
    contributors
FROM ranked
WHERE rank <= 3
