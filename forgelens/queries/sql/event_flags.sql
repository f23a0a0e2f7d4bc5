WITH {{silver}}
SELECT
    event_id,
    created_at,
    actor_login,
    coalesce(actor_login LIKE '%bot%', false) AS is_bot,
    org_id IS NOT NULL AS is_org,
    coalesce(event_type = 'CreateEvent', false) AS is_create,
    hour(created_at)::INTEGER AS hour_of_day,
    (dayofweek(created_at) + 1)::INTEGER AS day_of_week_index,
    strftime(created_at, '%a') AS day_of_week_name
FROM silver
