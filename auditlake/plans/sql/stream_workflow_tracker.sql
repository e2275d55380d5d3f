-- uses: workflow_steps, logged_runs
SELECT correlation_id, coalesce(status, 'unstarted') AS status, started_at, completed_at,
       step_count AS event_count, event_type AS last_event_type, "timestamp" AS last_event_at
FROM workflow_steps LEFT JOIN logged_runs ON workflow_id = correlation_id
WHERE step = step_count
