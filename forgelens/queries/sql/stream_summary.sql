WITH {{totals}}
SELECT total_events, distinct_actors, distinct_repos, bot_events, bot_actors, org_events, org_actors
FROM totals
