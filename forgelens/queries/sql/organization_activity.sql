WITH {{silver}},
organizations AS (
    SELECT
        org_id,
        first(org_login ORDER BY created_at DESC NULLS LAST, org_login) FILTER (org_login IS NOT NULL) AS org_login,
        count(*) AS event_count,
        count(DISTINCT actor_id) AS contributors,
        count(DISTINCT repo_id) AS repositories,
        count(actor_id) FILTER (actor_login LIKE '%bot%') AS bot_events,
        sum(count(*)) OVER () AS total
    FROM silver
    WHERE org_id IS NOT NULL
    GROUP BY org_id
)
SELECT
    * EXCLUDE (bot_events, total),
    (20000 * bot_events + event_count) // nullif(2 * event_count, 0) / 100.0 AS bot_percentage,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_org_events
FROM organizations
