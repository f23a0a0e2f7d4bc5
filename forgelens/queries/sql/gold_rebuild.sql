WITH {{silver}},
counts AS (
    SELECT counter, item, count(*) AS event_count, sum(count(*)) OVER (PARTITION BY counter) AS total
    FROM (
        SELECT
            unnest(['event_type', 'actor_login', 'repo_name', 'time_cell']) AS counter,
            unnest([event_type, actor_login, repo_name, strftime(created_at, '%a %-H')]) AS item
        FROM silver
        WHERE created_at > TIMESTAMP '1970-01-01'
    )
    GROUP BY counter, item
)
SELECT counter, item, event_count, (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage
FROM counts
