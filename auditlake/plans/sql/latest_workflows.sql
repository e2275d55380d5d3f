SELECT workflow_id, workspace_id, workflow_type, status, started_at, completed_at,
       row_number() OVER (ORDER BY started_at DESC, workflow_id)::INTEGER AS recency_rank
FROM workflow_history QUALIFY recency_rank <= 100
