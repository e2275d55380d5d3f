SELECT workspace_id, i.id AS integration_id, platform, configuration, last_sync
FROM workspaces
LEFT JOIN (FROM platform_integrations WHERE enabled AND platform IN ('code', 'scan')) i
    USING (workspace_id)
WHERE workspace_id IN (SELECT lookup_value FROM lookup_requests WHERE lookup_kind = 'workspace')
