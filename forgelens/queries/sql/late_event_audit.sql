WITH {{silver}},
loads AS (
    SELECT
        loaded_at,
        greatest(
            TIMESTAMP '1970-01-01',
            max(max(created_at)) OVER (ORDER BY loaded_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ) AS cursor_before
    FROM silver
    GROUP BY loaded_at
)
SELECT
    loaded_at,
    cursor_before,
    count(*) FILTER (created_at > cursor_before) AS counted_rows,
    count(*) FILTER (created_at = cursor_before) AS equal_rows,
    count(*) FILTER (created_at < cursor_before) AS late_rows,
    count(*) FILTER (created_at IS NULL) AS untimed_rows,
    max((epoch_us(cursor_before) - epoch_us(created_at)) // 1000000) FILTER (created_at < cursor_before)
        AS max_late_seconds
FROM silver JOIN loads USING (loaded_at)
GROUP BY loaded_at, cursor_before
