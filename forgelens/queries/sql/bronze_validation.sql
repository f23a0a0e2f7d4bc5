WITH {{bronze_records}},
{{parsed}}
SELECT
    record_id,
    CASE
        WHEN text IS NULL THEN ['null_payload']
        WHEN doc IS NULL THEN ['malformed']
        ELSE [
            problem FOR problem IN [
                CASE WHEN event_id IS NULL THEN 'id' END,
                CASE WHEN json_type(doc, '$.type') IS DISTINCT FROM 'VARCHAR' THEN 'type' END,
                CASE WHEN created_at IS NULL THEN 'created_at' END,
                CASE WHEN actor_id IS NULL THEN 'actor.id' END,
                CASE WHEN json_type(doc, '$.actor.login') IS DISTINCT FROM 'VARCHAR' THEN 'actor.login' END,
                CASE WHEN repo_id IS NULL THEN 'repo.id' END,
                CASE WHEN json_type(doc, '$.repo.name') IS DISTINCT FROM 'VARCHAR' THEN 'repo.name' END,
                CASE WHEN json_type(doc, '$.org') = 'OBJECT' AND org_id IS NULL THEN 'org.id' END
            ] IF problem IS NOT NULL
        ]
    END AS problems
FROM parsed
WHERE len(problems) > 0
