-- uses: arrived
SELECT (SELECT coalesce(max(id), 0) FROM audit_events)
           + row_number() OVER (ORDER BY received_at, topic_partition, topic_offset) AS id,
       event_id, event_version, event_type, platform, "timestamp", correlation_id, user_id,
       event_data, received_at AS created_at
FROM arrived ANTI JOIN audit_events USING (event_id)
