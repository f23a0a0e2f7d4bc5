WITH {{silver}},
weeks AS (
    SELECT DISTINCT actor_id, date_trunc('week', created_at)::DATE AS week
    FROM silver
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
firsts AS (SELECT actor_id, min(week) AS first_week FROM weeks GROUP BY actor_id),
lapsed AS (
    SELECT week, count(*) AS actors
    FROM (SELECT actor_id, week + 7 AS week FROM weeks EXCEPT SELECT actor_id, week FROM weeks)
    GROUP BY week
)
SELECT
    w.week AS week_start,
    count(*) AS active_actors,
    count(*) FILTER (w.week = f.first_week) AS new_actors,
    count(b.actor_id) AS retained_actors,
    count(*) FILTER (w.week > f.first_week AND b.actor_id IS NULL) AS returning_actors,
    coalesce(max(l.actors), 0) AS lapsed_actors
FROM weeks w
JOIN firsts f ON f.actor_id = w.actor_id
LEFT JOIN weeks b ON b.actor_id = w.actor_id AND b.week = w.week - 7
LEFT JOIN lapsed l ON l.week = w.week
GROUP BY w.week
