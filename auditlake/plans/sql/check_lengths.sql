-- uses: envelopes
WITH checked AS (
    SELECT *, if(length(rtrim(event_type, ' ')) > 100, ['event_type'], [])
              || if(length(rtrim(platform, ' ')) > 50, ['platform'], [])
              || if(length(rtrim(correlation_id, ' ')) > 255, ['correlation_id'], [])
              || if(length(rtrim(user_id, ' ')) > 255, ['user_id'], []) AS violations
    FROM envelopes WHERE decoded
)
SELECT DISTINCT topic_partition, topic_offset,
       if('event_type' IN violations, NULL, left(event_type, 100)) AS event_type,
       if('platform' IN violations, NULL, left(platform, 50)) AS platform,
       if('correlation_id' IN violations, NULL, left(correlation_id, 255)) AS correlation_id,
       if('user_id' IN violations, NULL, left(user_id, 255)) AS user_id,
       violations
FROM checked
