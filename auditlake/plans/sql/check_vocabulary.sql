SELECT table_name, 'platform' AS column_name, platform AS unknown_value, count(*) AS row_count
FROM (
    SELECT 'audit_events' AS table_name, platform FROM audit_events
    UNION ALL SELECT 'platform_integrations', platform FROM platform_integrations
    UNION ALL SELECT 'event_subscriptions', platform FROM event_subscriptions
)
WHERE platform NOT IN ('scraper', 'code', 'scan', 'review') GROUP BY ALL
UNION ALL
SELECT 'workflow_history', 'status', status, count(*) FROM workflow_history
WHERE status NOT IN ('started', 'in_progress', 'completed', 'failed') GROUP BY status
