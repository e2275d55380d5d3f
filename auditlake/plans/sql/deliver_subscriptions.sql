-- uses: arrived_matches, condition_tests
WITH trials AS (
    SELECT m.*, s.id AS subscription_id, coalesce(len([
        test FOR test IN tests
        IF list_contains(test.allowed, json_extract_string(event_data, test.pointer)) IS NOT TRUE
    ]) = 0, false) AS passes
    FROM arrived_matches m
    JOIN event_subscriptions s ON s.enabled AND s.workspace_id = target
         AND s.event_type = m.event_type AND s.platform = m.sent_platform
    JOIN condition_tests ON conditions = coalesce(s.filters, '{}')
)
SELECT target AS workspace_id, event_id, subscription_id, event_type, received_at,
       row_number() OVER (PARTITION BY target ORDER BY received_at, topic_partition, topic_offset)
           AS delivery_number
FROM trials WHERE passes
