WITH {{silver}},
{{people}}
SELECT
    row_number() OVER (ORDER BY count(DISTINCT event_id) DESC, actor_id) AS rank,
    actor_id,
    first(actor_login ORDER BY created_at DESC NULLS LAST, actor_login) FILTER (actor_login IS NOT NULL) AS actor_login,
    count(DISTINCT event_id) AS event_count,
    count(DISTINCT actor_login) AS logins
FROM people
GROUP BY actor_id
HAVING count(event_id) > 0
QUALIFY rank <= 10
