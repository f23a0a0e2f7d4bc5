merged_cells AS (
    SELECT
        hour_of_day,
        day_of_week_index,
        coalesce(day_of_week_name, new_name) AS day_of_week_name,
        coalesce(event_count, 0) + coalesce(added, 0) AS event_count,
        CASE WHEN added > 0 THEN TIMESTAMP '2024-04-02' ELSE timezone('UTC', last_updated) END AS last_updated
    FROM carried_time_counts
    FULL JOIN (
        SELECT
            hour(created_at)::INTEGER AS hour_of_day,
            (dayofweek(created_at) + 1)::INTEGER AS day_of_week_index,
            strftime(created_at, '%a') AS new_name,
            count(*) AS added
        FROM silver
        WHERE created_at > (SELECT cursor_time FROM cursors WHERE table_name = 'temporal_patterns')
        GROUP BY ALL
    ) USING (hour_of_day, day_of_week_index)
)
