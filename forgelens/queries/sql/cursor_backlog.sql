WITH {{silver}},
{{cursors}}
SELECT
    table_name,
    cursor_time,
    (SELECT count(*) FROM silver WHERE created_at > cursor_time) AS pending_rows,
    (SELECT count(*) FROM silver WHERE created_at = cursor_time) AS equal_rows,
    (SELECT count(*) FROM silver WHERE created_at < cursor_time) AS earlier_rows,
    (SELECT count(*) FROM silver WHERE created_at IS NULL) AS untimed_rows,
    (SELECT min(created_at) FROM silver WHERE created_at > cursor_time) AS first_pending,
    (SELECT max(created_at) FROM silver WHERE created_at > cursor_time) AS last_pending
FROM cursors
