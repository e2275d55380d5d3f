SELECT event_id, event_type, platform, "timestamp", correlation_id, user_id,
       row_number() OVER (ORDER BY "timestamp" DESC, event_id DESC) AS recency_rank
FROM audit_events
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-03 12:00:00+00'
  AND "timestamp" < TIMESTAMPTZ '2025-03-10 12:00:00+00'
