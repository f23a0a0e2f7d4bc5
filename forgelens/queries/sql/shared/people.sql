people AS (
    SELECT *
    FROM silver
    WHERE actor_id IS NOT NULL
      AND actor_id NOT IN (SELECT actor_id FROM silver WHERE actor_id IS NOT NULL AND actor_login LIKE '%bot%')
)
