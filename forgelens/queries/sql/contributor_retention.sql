WITH {{silver}},
weeks AS (
    SELECT
        actor_id,
        date_trunc('week', created_at)::DATE AS week,
        date_trunc('week', min(created_at) OVER (PARTITION BY actor_id))::DATE AS cohort_week
    FROM silver
    WHERE actor_id IS NOT NULL AND created_at IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT actor_id) AS cohort_size FROM weeks GROUP BY cohort_week)
SELECT
    cohort_week,
    ((week - cohort_week) // 7)::INTEGER AS week_offset,
    count(DISTINCT actor_id) AS active_actors,
    cohort_size,
    (20000 * active_actors + cohort_size) // nullif(2 * cohort_size, 0) / 100.0 AS percentage
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
