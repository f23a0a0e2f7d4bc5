WITH {{silver}},
missing AS (
    SELECT archive_hour, archive_hour - to_hours(row_number() OVER (ORDER BY archive_hour)) AS gap
    FROM generate_series(TIMESTAMP '2024-01-01 00:00', TIMESTAMP '2024-02-25 23:00', INTERVAL 1 HOUR) hours(archive_hour)
    ANTI JOIN silver ON archive_hour = date_trunc('hour', created_at)
)
SELECT
    archive_hour,
    strftime(archive_hour, '%Y-%m-%d-%-H') || '.json.gz' AS file_name,
    min(archive_hour) OVER (PARTITION BY gap) AS gap_start,
    (count(*) OVER (PARTITION BY gap))::INTEGER AS gap_hours
FROM missing
