-- uses: validated
-- The first valid message of each event id, as an event.
SELECT uuid AS event_id, version AS event_version, event_type, platform AS sent_platform,
       left(platform, 50) AS platform, coalesce(instant, received_at) AS "timestamp",
       make_timestamp(epoch_us(coalesce(instant, received_at)))::DATE AS event_date,
       left(correlation_id, 255) AS correlation_id, left(user_id, 255) AS user_id,
       event_data, workspace_id,
       event_data ->> '$.jurisdiction.framework' AS framework,
       event_data ->> '$.jurisdiction.region' AS region,
       event_data ->> '$.risk_context.change_severity' AS severity,
       received_at, topic_partition, topic_offset
FROM validated
WHERE fault IS NULL
QUALIFY row_number() OVER (
    PARTITION BY uuid ORDER BY received_at, topic_partition, topic_offset) = 1
