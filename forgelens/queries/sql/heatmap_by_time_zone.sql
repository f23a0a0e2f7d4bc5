WITH zones(time_zone) AS (VALUES ('America/Los_Angeles'), ('Europe/Berlin'), ('Asia/Kolkata')),
cells AS (
    SELECT time_zone, (cell // 24 + 1)::INTEGER AS day_of_week_index, (cell % 24)::INTEGER AS hour_of_day
    FROM (SELECT time_zone, unnest(range(168)) AS cell FROM zones)
),
local_events AS (
    SELECT
        *,
        dayofweek(timezone(time_zone, created_at)) + 1 AS day_of_week_index,
        hour(timezone(time_zone, created_at)) AS hour_of_day
    FROM (SELECT *, unnest((SELECT list(time_zone) FROM zones)) AS time_zone FROM silver_events)
    WHERE epoch_us(created_at) > 0
)
SELECT
    cells.*,
    count(created_at) AS event_count,
    count(actor_id) FILTER (actor_login LIKE '%bot%') AS bot_events
FROM cells LEFT JOIN local_events USING (time_zone, day_of_week_index, hour_of_day)
GROUP BY ALL
