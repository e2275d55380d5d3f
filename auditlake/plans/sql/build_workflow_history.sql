-- uses: workflow_steps, logged_runs
SELECT workflow_id, workspace_id, workflow_type, trigger_event_id, status, steps, result,
       started_at, completed_at, error_message
FROM logged_runs JOIN (
    SELECT correlation_id AS workflow_id, list(event_type ORDER BY step) AS steps
    FROM workflow_steps WHERE step BETWEEN start_step AND coalesce(end_step, step) GROUP BY ALL
) USING (workflow_id)
