WITH {{silver}},
{{bronze_records}},
{{parsed}},
events AS (
    SELECT actor_login, repo_name, created_at FROM silver
    UNION ALL
    SELECT actor_login, repo_name, created_at FROM parsed ANTI JOIN silver_events USING (event_id)
),
counts AS (
    SELECT gold_table, item, count(*) AS event_count, sum(count(*)) OVER (PARTITION BY gold_table) AS total
    FROM (
        SELECT unnest(['top_actors', 'top_repos']) AS gold_table, unnest([actor_login, repo_name]) AS item
        FROM events
        WHERE created_at > TIMESTAMP '1970-01-01'
    )
    GROUP BY gold_table, item
)
SELECT
    gold_table,
    row_number() OVER (PARTITION BY gold_table ORDER BY event_count DESC, item NULLS LAST) AS rank,
    item,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage_of_total
FROM counts
QUALIFY rank <= 10
