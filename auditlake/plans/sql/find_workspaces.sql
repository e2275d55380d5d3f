SELECT request_id, lookup_kind, workspace_id, user_id, name, jurisdiction, active
FROM lookup_requests JOIN (
    SELECT 'workspace' AS lookup_kind, workspace_id AS lookup_value, * FROM workspaces
    UNION ALL SELECT 'user', user_id, * FROM workspaces
    UNION ALL SELECT 'jurisdiction', jurisdiction, * FROM workspaces
) USING (lookup_kind, lookup_value)
