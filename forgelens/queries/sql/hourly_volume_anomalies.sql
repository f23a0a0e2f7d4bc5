WITH {{silver}},
hours AS (
    SELECT hour_start, count(created_at) AS event_count
    FROM (
        SELECT day + to_hours(unnest(range(24))) AS hour_start
        FROM (SELECT DISTINCT created_at::DATE::TIMESTAMP AS day FROM silver WHERE created_at IS NOT NULL)
    )
    LEFT JOIN silver ON hour_start = date_trunc('hour', created_at)
    GROUP BY hour_start
),
compared AS (
    SELECT
        this.hour_start,
        this.event_count,
        CASE WHEN count(earlier.event_count) >= 2 THEN median(earlier.event_count) END AS baseline
    FROM (SELECT *, unnest([7, 14, 21, 28]) AS days FROM hours) this
    LEFT JOIN hours earlier ON earlier.hour_start = this.hour_start - to_days(days)
    GROUP BY this.hour_start, this.event_count
)
SELECT
    *,
    CASE WHEN baseline IS NULL THEN 'unknown'
         WHEN event_count > 2 * baseline THEN 'spike'
         WHEN event_count < baseline / 2 THEN 'drop'
         ELSE 'normal' END AS status
FROM compared
