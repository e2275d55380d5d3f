-- uses: handled_types
SELECT event_id, event_type, platform, "timestamp"
FROM audit_events JOIN handled_types USING (event_type)
