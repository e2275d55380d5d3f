SELECT selection, event_id, event_type, platform, "timestamp", correlation_id, user_id
FROM (
    SELECT 'platform' AS selection, * FROM audit_events WHERE platform = 'scraper'
    UNION ALL SELECT 'type', * FROM audit_events WHERE event_type = 'GapIdentified'
    UNION ALL
    SELECT 'both', * FROM audit_events WHERE platform = 'scan' AND event_type = 'ViolationFound'
)
