WITH {{silver}},
{{people}},
audiences AS (
    SELECT repo_id, actor_id, count(*) OVER (PARTITION BY repo_id) AS size
    FROM people
    WHERE repo_id IS NOT NULL
    GROUP BY repo_id, actor_id
)
SELECT
    a.repo_id AS repo_id_a,
    b.repo_id AS repo_id_b,
    count(*) AS shared_actors,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audiences a JOIN audiences b ON a.actor_id = b.actor_id AND a.repo_id < b.repo_id
GROUP BY a.repo_id, b.repo_id, a.size, b.size
HAVING count(*) >= 3
