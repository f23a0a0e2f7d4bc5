WITH {{silver}},
{{runs}}
SELECT
    created_at::DATE AS event_date,
    event_type,
    count(*) AS event_count,
    min(arrival) AS first_run,
    max(arrival) AS last_run
FROM arrivals
GROUP BY ALL
