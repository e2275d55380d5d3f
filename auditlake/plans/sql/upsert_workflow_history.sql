-- uses: logged_runs
SELECT h.workflow_id, h.workspace_id, h.workflow_type, h.trigger_event_id,
       coalesce(r.status, h.status) AS status, h.started_at,
       coalesce(r.completed_at, h.completed_at) AS completed_at,
       if(r.status IS NULL, h.error_message, r.error_message) AS error_message,
       if(r.status IS NULL, 'kept', 'updated') AS merge_action
FROM workflow_history h
LEFT JOIN logged_runs r ON r.workflow_id = h.workflow_id
     AND r.status IN ('completed', 'failed') AND h.status IN ('started', 'in_progress')
UNION ALL
SELECT workflow_id, workspace_id, workflow_type, trigger_event_id, status, started_at, completed_at,
       error_message, 'inserted'
FROM logged_runs ANTI JOIN workflow_history USING (workflow_id)
WHERE workspace_id IS NULL OR workspace_id IN (SELECT workspace_id FROM workspaces)
