-- uses: verdicts
SELECT topic_partition, topic_offset, received_at, error_type, reason,
       count(*) AS refused_deliveries, message_value
FROM verdicts WHERE reason IS NOT NULL GROUP BY ALL
