WITH {{silver}},
active AS (
    SELECT DISTINCT actor_id, created_at::DATE AS day
    FROM silver
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
)
SELECT
    event_date,
    count(DISTINCT actor_id) FILTER (day = event_date) AS active_1d,
    count(DISTINCT actor_id) FILTER (day > event_date - 7) AS active_7d,
    count(DISTINCT actor_id) AS active_28d
FROM (SELECT DISTINCT day AS event_date FROM active)
JOIN active ON day BETWEEN event_date - 27 AND event_date
GROUP BY event_date
