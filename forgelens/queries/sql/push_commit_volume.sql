WITH {{bronze_records}},
{{parsed}},
pushes AS (
    SELECT
        repo_id,
        try_cast(nullif(regexp_extract(doc ->> '$.payload.size', '^-?[0-9]+$'), '') AS BIGINT) AS size,
        json_array_length(doc, '$.payload.commits') AS listed,
        [
            (email ->> '$') FOR email IN json_extract(doc, '$.payload.commits[*].author.email')
            IF json_type(email) = 'VARCHAR'
        ] AS emails
    FROM parsed
    WHERE event_type = 'PushEvent' AND event_id IS NOT NULL AND repo_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY emitted_at, record_id) = 1
)
SELECT
    repo_id,
    count(*) AS pushes,
    coalesce(sum(size), 0)::BIGINT AS declared_commits,
    coalesce(sum(listed), 0)::BIGINT AS listed_commits,
    len(list_distinct(flatten(list(emails)))) AS authors
FROM pushes
GROUP BY repo_id
