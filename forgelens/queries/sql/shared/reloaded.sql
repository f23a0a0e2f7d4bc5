kept AS (FROM silver WHERE loaded_at < TIMESTAMP '2024-03-23'),
stored AS (
    FROM kept
    UNION ALL
    SELECT
        event_id, event_type, created_at, actor_id, actor_login, repo_id, repo_name, org_id, org_login,
        TIMESTAMP '2024-04-02' AS loaded_at
    FROM parsed ANTI JOIN kept USING (event_id)
    WHERE event_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY emitted_at, record_id) = 1
)
