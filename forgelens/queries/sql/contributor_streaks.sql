WITH {{silver}},
days AS (
    SELECT DISTINCT actor_id, created_at::DATE AS day
    FROM silver
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
firsts AS (SELECT actor_id, day FROM days EXCEPT SELECT actor_id, day + 1 FROM days),
lasts AS (SELECT actor_id, day FROM days EXCEPT SELECT actor_id, day - 1 FROM days),
runs AS (
    SELECT f.actor_id, f.day AS first_day, min(l.day) - f.day + 1 AS length
    FROM firsts f JOIN lasts l ON l.actor_id = f.actor_id AND l.day >= f.day
    GROUP BY f.actor_id, f.day
)
SELECT
    actor_id,
    count(*) AS streaks,
    max(length)::BIGINT AS longest_days,
    first(first_day ORDER BY length DESC, first_day) AS longest_start
FROM runs
GROUP BY actor_id
