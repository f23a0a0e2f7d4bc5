WITH counts AS (
    SELECT board, name, count(*) AS event_count, sum(count(*)) OVER (PARTITION BY board) AS total
    FROM (SELECT unnest(['actors', 'repos']) AS board, unnest([actor_login, repo_name]) AS name FROM silver_events)
    GROUP BY board, name
)
SELECT
    board,
    row_number() OVER (PARTITION BY board ORDER BY event_count DESC, name NULLS LAST) AS rank,
    name,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total
FROM counts
QUALIFY rank <= 10
