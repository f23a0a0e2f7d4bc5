WITH {{silver}},
{{cursors}},
{{merged_types}},
{{merged_actors}},
{{merged_repos}},
{{merged_cells}},
items(gold_table, item, event_count, total) AS (
    SELECT 'event_distribution', event_type, event_count, CASE WHEN event_type IS NOT NULL THEN total END
    FROM merged_types
    UNION ALL
    (SELECT 'top_actors', actor_login, event_count, total FROM merged_actors ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
    UNION ALL
    (SELECT 'top_repos', repo_name, event_count, total FROM merged_repos ORDER BY 3 DESC, 2 NULLS LAST LIMIT 10)
    UNION ALL
    SELECT 'temporal_patterns', day_of_week_name || ' ' || hour_of_day, event_count, NULL FROM merged_cells
)
SELECT
    gold_table,
    item,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage,
    (SELECT max(created_at) FROM silver) AS new_cursor
FROM items
