WITH {{silver}},
boards AS (
    SELECT
        event_date,
        row_number() OVER (PARTITION BY event_date ORDER BY count(*) DESC, repo_name) AS rank,
        repo_name,
        count(*) AS event_count,
        sum(count(*)) OVER (PARTITION BY event_date) AS total
    FROM (SELECT created_at::DATE AS event_date, repo_name FROM silver)
    WHERE event_date IS NOT NULL AND repo_name IS NOT NULL
    GROUP BY event_date, repo_name
    QUALIFY rank <= 10
)
SELECT
    today.* EXCLUDE (total),
    (20000 * today.event_count + today.total) // nullif(2 * today.total, 0) / 100.0 AS percentage_of_day,
    yesterday.rank AS previous_rank
FROM boards today
LEFT JOIN boards yesterday
    ON yesterday.repo_name = today.repo_name AND yesterday.event_date = today.event_date - 1
