WITH {{silver}},
{{runs}}
SELECT
    run_no,
    count(event_id) AS total_events,
    count(DISTINCT actor_id) AS distinct_actors,
    count(DISTINCT repo_id) AS distinct_repos,
    count(DISTINCT actor_id) FILTER (actor_login LIKE '%bot%') AS bot_actors,
    count(DISTINCT actor_id) FILTER (org_id IS NOT NULL) AS org_actors
FROM runs LEFT JOIN arrivals ON arrival <= run_no
GROUP BY run_no
