-- uses: workspace_deletes
SELECT statement_id, workspace_id, history_rows, last_started_at
FROM workspace_deletes WHERE is_blocked
