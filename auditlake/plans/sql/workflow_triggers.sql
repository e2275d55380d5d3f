SELECT workflow_id, status, trigger_event_id, event_id IS NOT NULL AS trigger_found,
       event_type AS trigger_type, platform AS trigger_platform, "timestamp" AS triggered_at,
       epoch_us(started_at) - epoch_us("timestamp") AS reaction_micros
FROM workflow_history LEFT JOIN audit_events ON event_id = lower(trigger_event_id)
