-- uses: validated
SELECT DISTINCT topic_partition, topic_offset, uuid AS event_id, version AS event_version,
       instant AS "timestamp",
       if(v.event_id IS NOT NULL AND uuid IS NULL, ['event_id'], [])
       || if(v.event_version IS NOT NULL AND version IS NULL, ['event_version'], [])
       || if(timestamp_text IS NOT NULL AND instant IS NULL, ['timestamp'], []) AS violations
FROM validated v WHERE decoded
