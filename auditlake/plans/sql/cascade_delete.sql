-- uses: workspace_deletes
FROM (
    SELECT 'workspaces' AS table_name, id, workspace_id FROM workspaces
    UNION ALL SELECT 'platform_integrations', id, workspace_id FROM platform_integrations
    UNION ALL SELECT 'event_subscriptions', id, workspace_id FROM event_subscriptions
    UNION ALL SELECT 'automation_rules', id, workspace_id FROM automation_rules
)
WHERE workspace_id NOT IN (SELECT workspace_id FROM workspace_deletes WHERE NOT is_blocked)
