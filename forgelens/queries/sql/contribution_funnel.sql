WITH usable AS (
    SELECT actor_id, repo_id, event_type, epoch_us(created_at) AS micros
    FROM silver_events
    WHERE actor_id IS NOT NULL AND repo_id IS NOT NULL AND created_at IS NOT NULL
),
stars AS (
    SELECT actor_id, repo_id, min(micros) AS star FROM usable WHERE event_type = 'WatchEvent' GROUP BY ALL
),
forks AS (
    SELECT actor_id, repo_id, star, min(micros) FILTER (event_type = 'ForkEvent' AND micros >= star) AS fork
    FROM stars JOIN usable USING (actor_id, repo_id)
    GROUP BY ALL
),
requests AS (
    SELECT
        actor_id, repo_id, star, fork,
        min(micros) FILTER (event_type = 'PullRequestEvent' AND micros >= fork) AS request
    FROM forks JOIN usable USING (actor_id, repo_id)
    GROUP BY ALL
)
SELECT
    repo_id,
    count(*) AS starred,
    count(fork) AS forked,
    count(request) AS contributed,
    quantile_disc((request - star) // 1000000, 0.5) AS median_seconds
FROM requests
GROUP BY repo_id
