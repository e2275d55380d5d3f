SELECT request_id, event_id IS NOT NULL AS is_found, event_id, event_type, platform, "timestamp",
       event_data
FROM lookup_requests LEFT JOIN audit_events ON event_id = lower(lookup_value)
WHERE lookup_kind = 'event'
