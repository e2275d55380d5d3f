-- uses: verdicts
SELECT topic_partition, max(topic_offset) + 1 AS next_offset, count(*) AS deliveries,
       count(*) FILTER (reason IS NULL) AS stored,
       count(*) FILTER (reason IS NULL AND received_at >= TIMESTAMPTZ '2025-04-08 00:00:00+00')
           AS stored_after_restart,
       count(reason) AS refused
FROM verdicts GROUP BY ALL
