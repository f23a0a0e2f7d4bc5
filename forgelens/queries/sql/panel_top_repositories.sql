WITH {{silver}},
counts AS (
    SELECT repo_name, count(*) AS event_count, sum(count(*)) OVER () AS total
    FROM silver
    WHERE created_at > TIMESTAMP '1970-01-01'
    GROUP BY repo_name
)
SELECT
    row_number() OVER (ORDER BY event_count DESC, repo_name NULLS LAST) AS rank,
    repo_name,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total
FROM counts
QUALIFY rank <= 10
