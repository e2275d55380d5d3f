-- uses: verdicts
SELECT v.uuid AS event_id, e.id IS NOT NULL AS in_log, count(*) AS deliveries,
       if(e.id IS NULL, winner.topic_partition, NULL) AS winner_partition,
       if(e.id IS NULL, winner.topic_offset, NULL) AS winner_offset,
       count(v.reason) AS refused,
       count(*) FILTER (v.message_value != coalesce(e.event_data, winner.message_value))
           AS differing
FROM verdicts v
JOIN verdicts winner ON winner.uuid = v.uuid AND winner.fault IS NULL AND winner.turn = 1
LEFT JOIN audit_events e ON e.event_id = v.uuid
WHERE v.fault IS NULL
GROUP BY ALL HAVING refused > 0
