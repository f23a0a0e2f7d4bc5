WITH RECURSIVE {{bronze_records}},
{{parsed}},
forks AS (
    SELECT try_cast(nullif(regexp_extract(doc ->> '$.payload.forkee.id', '^-?[0-9]+$'), '') AS BIGINT) AS fork, min(repo_id) AS parent
    FROM parsed
    WHERE event_type = 'ForkEvent' AND repo_id IS NOT NULL AND fork IS NOT NULL
    GROUP BY fork
),
descendants(fork, root_id, depth) AS (
    SELECT fork, parent, 1 FROM forks WHERE parent NOT IN (SELECT fork FROM forks)
    UNION ALL
    SELECT forks.fork, root_id, depth + 1 FROM forks JOIN descendants ON forks.parent = descendants.fork
)
SELECT fork AS repo_id, parent AS parent_id, root_id, depth
FROM forks LEFT JOIN descendants USING (fork)
