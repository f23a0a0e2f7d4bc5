WITH {{silver}},
{{cursors}}
SELECT
    table_name,
    cursor_time AS previous_cursor,
    coalesce((SELECT max(created_at) FROM silver), cursor_time) AS last_processed_timestamp,
    TIMESTAMP '2024-04-02' AS last_update_time
FROM cursors
UNION ALL
SELECT
    table_name,
    timezone('UTC', last_processed_timestamp),
    timezone('UTC', last_processed_timestamp),
    timezone('UTC', last_update_time)
FROM gold_cursors ANTI JOIN cursors USING (table_name)
