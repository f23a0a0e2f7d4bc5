WITH {{silver}}
SELECT
    repo_id,
    time_bucket(INTERVAL 15 MINUTE, created_at) - to_minutes(15 * back) AS window_start,
    count(*) FILTER (event_type = 'WatchEvent') AS stars,
    count(*) FILTER (event_type = 'ForkEvent') AS forks
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM silver)
WHERE event_type IN ('WatchEvent', 'ForkEvent') AND repo_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1, 2
HAVING count(*) >= 3
