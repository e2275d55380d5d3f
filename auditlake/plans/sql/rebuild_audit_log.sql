-- uses: arrived
SELECT event_id, topic_partition, topic_offset, event_type, platform, "timestamp", event_date,
       workspace_id, framework, region, severity
FROM arrived
