objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM records
),
parsed AS (
    SELECT
        objects.*,
        try_cast(nullif(regexp_extract(doc ->> '$.id', '^-?[0-9]+$'), '') AS BIGINT) AS event_id,
        doc ->> '$.type' AS event_type,
        CASE
            WHEN regexp_matches(doc ->> '$.created_at', '^\d{4}-\d\d-\d\d[T ].*(Z|[+-]\d\d(:?\d\d)?)$')
                THEN timezone('UTC', try_cast(doc ->> '$.created_at' AS TIMESTAMPTZ))
            WHEN regexp_matches(doc ->> '$.created_at', '^\d{4}-\d\d-\d\d([T ][0-9:.]+)?$')
                THEN try_cast(doc ->> '$.created_at' AS TIMESTAMP)
        END AS created_at,
        try_cast(nullif(regexp_extract(doc ->> '$.actor.id', '^-?[0-9]+$'), '') AS BIGINT) AS actor_id,
        doc ->> '$.actor.login' AS actor_login,
        try_cast(nullif(regexp_extract(doc ->> '$.repo.id', '^-?[0-9]+$'), '') AS BIGINT) AS repo_id,
        doc ->> '$.repo.name' AS repo_name,
        try_cast(nullif(regexp_extract(doc ->> '$.org.id', '^-?[0-9]+$'), '') AS BIGINT) AS org_id,
        doc ->> '$.org.login' AS org_login
    FROM objects
)
