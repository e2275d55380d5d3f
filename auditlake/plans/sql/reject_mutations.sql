-- uses: named_requests
SELECT statement_id, count(*) AS request_count, count(DISTINCT e.id) AS events_hit,
       if(events_hit > 0, 'rejected', 'no_effect') AS outcome,
       if(events_hit > 0, 'Events are immutable and cannot be modified or deleted', NULL)
           AS error_message
FROM named_requests r LEFT JOIN audit_events e ON e.event_id = lower(r.event_id)
WHERE target_table = 'audit_events' AND change_kind IN ('update', 'delete')
GROUP BY statement_id
