-- uses: named_requests
-- Each delete statement with the workspaces it names, their history and whether it is blocked.
SELECT statement_id, workspace_id, count(h.id) AS history_rows, max(started_at) AS last_started_at,
       max(count(h.id)) OVER (PARTITION BY statement_id) > 0 AS is_blocked
FROM (
    SELECT DISTINCT statement_id, workspace_id FROM named_requests
    WHERE target_table = 'workspaces' AND change_kind = 'delete' AND workspace_id IS NOT NULL
) LEFT JOIN workflow_history h USING (workspace_id)
GROUP BY statement_id, workspace_id
