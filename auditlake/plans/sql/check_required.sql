-- uses: envelopes
SELECT DISTINCT topic_partition, topic_offset,
       if(event_id IS NULL, ['event_id'], []) || if(event_version IS NULL, ['event_version'], [])
       || if(event_type IS NULL, ['event_type'], []) || if(platform IS NULL, ['platform'], [])
           AS violations,
       len(violations) = 0 AS passed
FROM envelopes WHERE decoded
