WITH {{bronze_records}},
{{parsed}},
steps AS (
    SELECT
        repo_id,
        try_cast(nullif(regexp_extract(doc ->> '$.payload.number', '^-?[0-9]+$'), '') AS BIGINT) AS pr_number,
        created_at,
        (doc ->> '$.payload.action') = 'closed' AND (doc -> '$.payload.pull_request.merged') = 'true' AS merges,
        min(created_at) FILTER ((doc ->> '$.payload.action') = 'opened') OVER (PARTITION BY repo_id, pr_number) AS opened_at
    FROM parsed
    WHERE event_type = 'PullRequestEvent'
)
SELECT
    repo_id,
    pr_number,
    opened_at,
    min(created_at) FILTER (merges AND created_at >= opened_at) AS merged_at,
    (epoch_us(merged_at) - epoch_us(opened_at)) // 1000000 AS seconds_to_merge
FROM steps
WHERE repo_id IS NOT NULL AND pr_number IS NOT NULL AND opened_at IS NOT NULL
GROUP BY repo_id, pr_number, opened_at
