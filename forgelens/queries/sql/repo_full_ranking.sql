WITH ranked AS (
    SELECT
        row_number() OVER by_activity AS rank,
        repo_name,
        count(*) AS event_count,
        sum(count(*)) OVER by_activity AS so_far,
        sum(count(*)) OVER () AS total
    FROM silver_events
    GROUP BY repo_name
    WINDOW by_activity AS (ORDER BY count(*) DESC, repo_name NULLS LAST)
)
SELECT
    rank,
    repo_name,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total,
    (20000 * so_far + total) // nullif(2 * total, 0) / 100.0 AS cumulative_percentage
FROM ranked
