WITH {{silver}},
{{people}},
work AS (
    SELECT
        repo_id,
        count(*) AS events,
        sum(count(*)) OVER (PARTITION BY repo_id) AS total,
        sum(count(*)) OVER (PARTITION BY repo_id ORDER BY count(*) DESC, actor_id) - count(*) AS by_busier
    FROM people
    WHERE repo_id IS NOT NULL AND event_type IN ('PushEvent', 'PullRequestEvent')
    GROUP BY repo_id, actor_id
)
SELECT
    repo_id,
    count(*) AS people,
    sum(events)::BIGINT AS event_count,
    count(*) FILTER (2 * by_busier < total) AS bus_factor
FROM work
GROUP BY repo_id
