WITH members AS (
    SELECT event_type, event_version, created_at, total,
           unnest(json_keys(event_data)) AS member_name,
           unnest(json_type(event_data, '$.*')) AS kind
    FROM (
        SELECT *, count(*) OVER (PARTITION BY event_type, event_version) AS total FROM audit_events
    )
)
SELECT event_type, event_version, member_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_kind,
       count(*) AS event_count, count(*) / max(total) AS event_share,
       min(created_at) AS first_seen_at, max(created_at) AS last_seen_at
FROM members GROUP BY ALL
