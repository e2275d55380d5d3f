-- uses: envelopes
SELECT DISTINCT topic_partition, topic_offset, decoded, event_id, event_version, event_type,
       platform, timestamp_text, correlation_id, user_id, event_data
FROM envelopes
