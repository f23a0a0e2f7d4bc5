WITH {{requests}},
hours AS (
    SELECT unnest(generate_series(min(archive_hour), max(archive_hour), INTERVAL 1 HOUR)) AS archive_hour
    FROM requests
)
SELECT
    archive_hour,
    count(run_id) AS runs,
    count(*) FILTER (http_status = 200) AS successes,
    count(DISTINCT started_on) FILTER (http_status = 200) AS success_days,
    CASE WHEN runs = 0 THEN 'skipped'
         WHEN successes = 0 THEN 'failed'
         WHEN success_days > 1 THEN 'repeated'
         ELSE 'fetched' END AS status
FROM hours LEFT JOIN requests USING (archive_hour)
GROUP BY archive_hour
