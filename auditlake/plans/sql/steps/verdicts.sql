-- uses: validated
-- Every delivery with the reason and error type of its refusal; both are null if it is stored.
WITH ordered AS (
    SELECT *, uuid IN (SELECT event_id FROM audit_events) AS is_logged, row_number() OVER (
        PARTITION BY uuid, fault ORDER BY received_at, topic_partition, topic_offset) AS turn
    FROM validated
)
SELECT *, coalesce(fault, if(turn > 1 OR is_logged, 'duplicate', NULL)) AS reason,
       if(reason NOT IN ('decode', 'unhandled'), 'storage', reason) AS error_type
FROM ordered
