WITH {{silver}},
{{sessions}}
SELECT actor_id, started_at, ended_at, event_count FROM sessions
