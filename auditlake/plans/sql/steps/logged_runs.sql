-- uses: workflow_steps
-- One row per workflow that the log has a start for.
SELECT s.correlation_id AS workflow_id, s.workspace_id,
       coalesce(s.event_data ->> '$.workflow_type', 'unknown') AS workflow_type,
       s.event_id AS trigger_event_id,
       CASE WHEN (e.event_data ->> '$.error') IS NOT NULL THEN 'failed'
            WHEN e.id IS NOT NULL THEN 'completed'
            WHEN s.step < s.step_count THEN 'in_progress'
            ELSE 'started' END AS status,
       e.event_data AS result, s."timestamp" AS started_at, e."timestamp" AS completed_at,
       e.event_data ->> '$.error' AS error_message
FROM workflow_steps s
LEFT JOIN workflow_steps e ON e.correlation_id = s.correlation_id AND e.step = s.end_step
WHERE s.step = s.start_step
