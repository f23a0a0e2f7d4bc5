WITH {{bronze_records}},
{{parsed}},
steps AS (
    SELECT
        repo_id,
        try_cast(nullif(regexp_extract(doc ->> '$.payload.issue.number', '^-?[0-9]+$'), '') AS BIGINT) AS issue_number,
        created_at,
        (doc ->> '$.payload.action') = 'closed' AS closes,
        min(created_at) FILTER ((doc ->> '$.payload.action') = 'opened') OVER (PARTITION BY repo_id, issue_number) AS opened_at
    FROM parsed
    WHERE event_type = 'IssuesEvent'
)
SELECT
    repo_id,
    issue_number,
    opened_at,
    min(created_at) FILTER (closes AND created_at >= opened_at) AS closed_at,
    (epoch_us(closed_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_close
FROM steps
WHERE repo_id IS NOT NULL AND issue_number IS NOT NULL AND opened_at IS NOT NULL
GROUP BY repo_id, issue_number, opened_at
