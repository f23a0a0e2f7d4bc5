WITH {{silver}},
{{cursors}},
{{merged_repos}}
SELECT
    row_number() OVER (ORDER BY event_count DESC, repo_name NULLS LAST) AS rank,
    repo_name,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total,
    TIMESTAMP '2024-04-02' AS last_updated
FROM merged_repos
QUALIFY rank <= 10
