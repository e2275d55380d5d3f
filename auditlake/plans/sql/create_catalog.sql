-- uses: logged
SELECT 'audit_events' AS object_name, 'table' AS object_kind, count(*) AS row_count FROM logged
UNION ALL SELECT 'workspaces', 'table', count(*) FROM workspaces
UNION ALL SELECT 'platform_integrations', 'table', count(*) FROM platform_integrations
UNION ALL SELECT 'event_subscriptions', 'table', count(*) FROM event_subscriptions
UNION ALL SELECT 'automation_rules', 'table', count(*) FROM automation_rules
UNION ALL SELECT 'workflow_history', 'table', count(*) FROM workflow_history
UNION ALL
SELECT 'event_statistics', 'view', count(DISTINCT (platform, event_type, event_date)) FROM logged
UNION ALL
SELECT 'recent_events', 'view', count(*)
FROM logged WHERE "timestamp" >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
UNION ALL SELECT 'active_workspaces_summary', 'view', count(*) FROM workspaces WHERE active
