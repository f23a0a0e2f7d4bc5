WITH {{silver}},
counts AS (
    SELECT actor_login, count(*) AS event_count, sum(count(*)) OVER () AS total
    FROM silver
    WHERE created_at > TIMESTAMP '1970-01-01'
    GROUP BY actor_login
)
SELECT
    row_number() OVER (ORDER BY event_count DESC, actor_login NULLS LAST) AS rank,
    actor_login,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total
FROM counts
QUALIFY rank <= 10
