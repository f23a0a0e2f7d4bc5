WITH {{silver}},
{{bronze_records}},
{{parsed}},
stored(target, item, actor_id) AS (
    SELECT 'bronze', NULL, actor_id FROM parsed
    UNION ALL
    SELECT 'silver', NULL, actor_id FROM silver
    UNION ALL
    SELECT unnest(['event_type', 'actor_login', 'repo_name']), unnest([event_type, actor_login, repo_name]), actor_id
    FROM silver
    WHERE created_at > TIMESTAMP '1970-01-01'
),
judged AS (
    SELECT target, item, coalesce(automated, false) AS listed FROM stored LEFT JOIN actor_labels USING (actor_id)
    UNION ALL
    VALUES ('bronze', NULL, NULL), ('silver', NULL, NULL)
)
SELECT target, item, count(*) FILTER (NOT listed) AS remaining, count(*) FILTER (listed) AS removed
FROM judged
GROUP BY target, item
HAVING remaining > 0 OR target IN ('bronze', 'silver')
