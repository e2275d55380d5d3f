WITH attempts AS (
    SELECT id, workflow_type, step ->> '$.name' AS step_name, step ->> '$.status' AS status,
           CASE WHEN regexp_full_match(step ->> '$.duration_ms', '[0-9]{1,12}')
                THEN (step ->> '$.duration_ms')::BIGINT END AS millis
    FROM (SELECT id, workflow_type, unnest(steps -> '$[*]') AS step FROM workflow_history)
)
SELECT workflow_type, step_name, count(*) AS attempts, count(DISTINCT id) AS run_count,
       count(*) FILTER (status = 'failed') AS failed_attempts,
       sum(millis)::DOUBLE / count(millis) AS mean_duration_ms, max(millis) AS max_duration_ms
FROM attempts WHERE step_name IS NOT NULL GROUP BY ALL
