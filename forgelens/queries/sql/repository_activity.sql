WITH {{silver}}
SELECT
    repo_id,
    first(repo_name ORDER BY created_at DESC NULLS LAST, repo_name) FILTER (repo_name IS NOT NULL) AS repo_name,
    count(*) AS event_count,
    count(DISTINCT actor_id) AS contributors,
    count(*) FILTER (event_type = 'PushEvent') AS pushes,
    count(*) FILTER (event_type = 'PullRequestEvent') AS pull_requests,
    count(*) FILTER (event_type = 'IssuesEvent') AS issues,
    count(*) FILTER (event_type = 'WatchEvent') AS stars,
    count(*) FILTER (event_type = 'ForkEvent') AS forks,
    count(actor_id) FILTER (actor_login LIKE '%bot%') AS bot_events,
    max(created_at) AS last_seen
FROM silver
WHERE repo_id IS NOT NULL
GROUP BY repo_id
