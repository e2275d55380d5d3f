-- uses: named_requests
SELECT change_id, target_table, workspace_id
FROM named_requests ANTI JOIN workspaces USING (workspace_id)
WHERE change_kind = 'insert' AND workspace_id IS NOT NULL AND target_table IN (
    'platform_integrations', 'event_subscriptions', 'automation_rules', 'workflow_history')
