WITH checks AS (
    SELECT
        unnest([
            {check_name: 'null_event_id', failed_rows: count(*) - count(event_id)},
            {check_name: 'null_event_type', failed_rows: count(*) - count(event_type)},
            {check_name: 'null_created_at', failed_rows: count(*) - count(created_at)},
            {check_name: 'null_actor_id', failed_rows: count(*) - count(actor_id)},
            {check_name: 'null_repo_id', failed_rows: count(*) - count(repo_id)},
            {check_name: 'repeated_event_id', failed_rows: count(event_id) - count(DISTINCT event_id)},
            {check_name: 'future_created_at', failed_rows: count(*) FILTER (created_at > loaded_at)},
            {check_name: 'blank_actor_login', failed_rows: count(*) FILTER (coalesce(trim(actor_login, ' '), '') = '')},
            {check_name: 'half_org', failed_rows: count(*) FILTER ((org_id IS NULL) <> (org_login IS NULL))}
        ], recursive := true),
        count(*) AS total_rows
    FROM silver_events
)
SELECT *, (20000 * failed_rows + total_rows) // nullif(2 * total_rows, 0) / 100.0 AS percentage
FROM checks
