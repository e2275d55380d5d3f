SELECT platform, count(*) AS event_count, count(*) - count(drift) AS not_version_7,
       count(*) FILTER (drift > 60000) AS time_mismatches, max(drift) AS max_drift_ms
FROM (
    SELECT platform, CASE WHEN event_id[15] = '7' THEN abs(
        ('0x' || replace(event_id, '-', '')[:12])::BIGINT
        - floor(epoch_us("timestamp") / 1000)::BIGINT
    ) END AS drift
    FROM audit_events
)
GROUP BY ALL
