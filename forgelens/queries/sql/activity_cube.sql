WITH {{silver}},
dimensions AS (
    SELECT
        date_trunc('week', created_at)::DATE AS week_start,
        event_type,
        coalesce(actor_login LIKE '%bot%', false) AS is_bot,
        org_id IS NOT NULL AS is_org,
        actor_id
    FROM silver
)
SELECT
    grouping(week_start, event_type, is_bot, is_org)::INTEGER AS rolled_up,
    week_start,
    event_type,
    is_bot,
    is_org,
    count(*) AS event_count,
    count(DISTINCT actor_id) AS distinct_actors
FROM dimensions
GROUP BY CUBE (week_start, event_type, is_bot, is_org)
HAVING count(*) > 0
