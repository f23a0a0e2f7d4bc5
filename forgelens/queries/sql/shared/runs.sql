arrivals AS (
    SELECT
        *,
        CASE WHEN loaded_at < TIMESTAMP '2024-02-15' THEN 1
             WHEN loaded_at < TIMESTAMP '2024-03-10' THEN 2
             ELSE 3 END AS arrival
    FROM silver
),
runs AS (
    SELECT
        run_no,
        greatest(TIMESTAMP '1970-01-01', (SELECT max(created_at) FROM arrivals WHERE arrival < run_no)) AS cursor_before,
        greatest(TIMESTAMP '1970-01-01', (SELECT max(created_at) FROM arrivals WHERE arrival <= run_no)) AS cursor_after
    FROM (VALUES (1), (2), (3)) numbers(run_no)
),
counted AS (
    SELECT arrivals.* FROM arrivals JOIN runs ON arrival = run_no WHERE created_at > cursor_before
)
