SELECT *, (SELECT coalesce(max(id), 0) FROM audit_events)
              + row_number() OVER (ORDER BY occurred_at NULLS LAST, outbox_id) AS id
FROM (SELECT DISTINCT outbox_id, occurred_at FROM platform_outbox)
