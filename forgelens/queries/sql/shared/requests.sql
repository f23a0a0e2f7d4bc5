requests AS (
    SELECT
        *,
        timezone('UTC', started_at)::DATE AS started_on,
        date_trunc('hour', timezone('UTC', started_at)) - INTERVAL 1 MONTH AS archive_hour
    FROM fetch_runs
)
