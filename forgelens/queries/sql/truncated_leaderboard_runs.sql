WITH {{silver}},
{{runs}},
board_1 AS (
    SELECT
        1 AS run_no,
        row_number() OVER (ORDER BY event_count DESC, repo_name NULLS LAST) AS rank,
        *,
        sum(event_count) OVER () AS total
    FROM (
        SELECT repo_name, count(*) AS event_count FROM counted WHERE arrival = 1 GROUP BY repo_name
    )
    QUALIFY rank <= 10
),
board_2 AS (
    SELECT
        2 AS run_no,
        row_number() OVER (ORDER BY event_count DESC, repo_name NULLS LAST) AS rank,
        *,
        sum(event_count) OVER () AS total
    FROM (
        SELECT repo_name, coalesce(event_count, 0) + coalesce(added, 0) AS event_count
        FROM (SELECT repo_name, event_count FROM board_1)
        FULL JOIN (SELECT repo_name, count(*) AS added FROM counted WHERE arrival = 2 GROUP BY repo_name) USING (repo_name)
    )
    QUALIFY rank <= 10
),
board_3 AS (
    SELECT
        3 AS run_no,
        row_number() OVER (ORDER BY event_count DESC, repo_name NULLS LAST) AS rank,
        *,
        sum(event_count) OVER () AS total
    FROM (
        SELECT repo_name, coalesce(event_count, 0) + coalesce(added, 0) AS event_count
        FROM (SELECT repo_name, event_count FROM board_2)
        FULL JOIN (SELECT repo_name, count(*) AS added FROM counted WHERE arrival = 3 GROUP BY repo_name) USING (repo_name)
    )
    QUALIFY rank <= 10
)
SELECT
    run_no,
    rank,
    repo_name,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total,
    (
        SELECT count(*) FROM counted
        WHERE arrival <= run_no AND counted.repo_name IS NOT DISTINCT FROM boards.repo_name
    ) AS true_count
FROM (FROM board_1 UNION ALL FROM board_2 UNION ALL FROM board_3) boards
