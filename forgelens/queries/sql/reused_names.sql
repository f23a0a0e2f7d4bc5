WITH holders AS (
    SELECT 'actors' AS board, actor_login AS name, actor_id AS id, count(*) AS events FROM silver_events GROUP BY ALL
    UNION ALL
    SELECT 'repos', repo_name, repo_id, count(*) FROM silver_events GROUP BY ALL
)
SELECT
    board,
    name,
    count(*) AS ids,
    sum(events)::BIGINT AS event_count,
    (20000 * max(events) + event_count) // (2 * event_count) / 100.0 AS main_percentage
FROM holders
WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY board, name
HAVING ids > 1
