-- uses: validated
WITH disorder AS (
    SELECT topic_partition, topic_offset
    FROM (SELECT DISTINCT * FROM validated WHERE fault IS NULL AND message_key IS NOT NULL)
    QUALIFY instant < max(instant) OVER (
        PARTITION BY topic_partition, message_key ORDER BY topic_offset)
)
SELECT topic_partition, count(DISTINCT topic_offset) AS message_count,
       count(*) - message_count AS repeated_deliveries,
       min(topic_offset) AS first_offset, max(topic_offset) AS last_offset,
       last_offset - first_offset + 1 - message_count AS missing_offsets,
       (SELECT count(*) FROM disorder d WHERE d.topic_partition = m.topic_partition) AS out_of_order
FROM bus_messages m GROUP BY topic_partition
