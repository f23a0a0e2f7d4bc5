WITH {{silver}},
weekly AS (
    SELECT date_trunc('week', created_at)::DATE AS week_start, repo_id, count(DISTINCT actor_id) AS stargazers
    FROM silver
    WHERE event_type = 'WatchEvent' AND repo_id IS NOT NULL AND actor_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT
        this.*,
        coalesce(previous.stargazers, 0) AS previous_stargazers,
        this.stargazers - previous_stargazers AS gain
    FROM weekly this
    LEFT JOIN weekly previous ON previous.repo_id = this.repo_id AND previous.week_start = this.week_start - 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY gain DESC, repo_id) AS rank,
    * EXCLUDE (week_start)
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
