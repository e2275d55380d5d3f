SELECT s.event_id AS start_event_id, s.correlation_id, s."timestamp" AS started_at,
       e.event_id AS end_event_id,
       epoch_us(e."timestamp") - epoch_us(s."timestamp") AS duration_micros,
       e.id IS NULL AS is_overdue
FROM audit_events s
LEFT JOIN (FROM audit_events WHERE event_type = 'AuditCompleted') e
  ON e.correlation_id = s.correlation_id
 AND epoch_us(e."timestamp") - epoch_us(s."timestamp") BETWEEN 0 AND 3600000000
WHERE s.event_type = 'AuditStarted'
QUALIFY row_number() OVER (PARTITION BY s.event_id ORDER BY e."timestamp", e.id) = 1
