WITH {{silver}},
counts AS (
    SELECT event_type, count(*) AS event_count, sum(count(*)) OVER () AS total
    FROM silver
    WHERE created_at > TIMESTAMP '1970-01-01'
    GROUP BY event_type
)
SELECT
    (row_number() OVER (ORDER BY event_count DESC, event_type NULLS LAST))::INTEGER AS position,
    event_type,
    event_count,
    (20000 * event_count + total) // nullif(2 * total, 0) / 100.0 AS percentage
FROM counts
