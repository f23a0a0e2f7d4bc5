WITH {{totals}}
SELECT total_events, distinct_actors AS total_contributors, distinct_repos AS total_repositories
FROM totals
