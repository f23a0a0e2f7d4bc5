WITH {{silver}},
changes AS (
    SELECT repo_id, min(repo_name) AS name, created_at AS valid_from
    FROM silver
    WHERE repo_id IS NOT NULL AND repo_name IS NOT NULL AND created_at IS NOT NULL
    GROUP BY repo_id, created_at
    QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY repo_id ORDER BY created_at)
)
SELECT
    repo_id,
    (row_number() OVER in_time)::INTEGER AS version,
    name AS repo_name,
    valid_from,
    lead(valid_from) OVER in_time AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY repo_id ORDER BY valid_from)
