cursors AS (
    SELECT
        table_name,
        CASE WHEN last_update_time IS NULL THEN TIMESTAMP '1970-01-01'
             ELSE timezone('UTC', last_processed_timestamp) END AS cursor_time
    FROM (VALUES ('event_distribution'), ('top_actors'), ('top_repos'), ('temporal_patterns')) managed(table_name)
    LEFT JOIN gold_cursors USING (table_name)
)
