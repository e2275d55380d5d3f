SELECT workspace_id, s.id AS subscription_id, event_type, platform, filters
FROM workspaces
LEFT JOIN (
    FROM event_subscriptions WHERE enabled AND event_type IN ('RegulatoryUpdate', 'LawFetched')
) s USING (workspace_id)
WHERE workspace_id IN (SELECT lookup_value FROM lookup_requests WHERE lookup_kind = 'workspace')
