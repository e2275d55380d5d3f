SELECT request_id, row_number() OVER trail AS step_number, correlation_id, event_id, event_type,
       platform, "timestamp",
       epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER trail AS micros_since_previous
FROM lookup_requests JOIN audit_events ON correlation_id = lookup_value
WHERE lookup_kind = 'correlation'
WINDOW trail AS (PARTITION BY request_id ORDER BY "timestamp", id)
