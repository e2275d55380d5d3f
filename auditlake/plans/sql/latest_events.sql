SELECT event_id, event_type, platform, "timestamp",
       row_number() OVER (ORDER BY "timestamp" DESC, event_id DESC)::INTEGER AS recency_rank
FROM audit_events QUALIFY recency_rank <= 10
