-- uses: logged
WITH asked AS (
    FROM lookup_requests JOIN workspaces ON workspace_id = lookup_value
    WHERE lookup_kind = 'workspace'
),
exported AS (
    FROM (
        SELECT request_id, from_time, to_time, true AS is_direct, "timestamp", event_data
        FROM asked JOIN logged USING (workspace_id)
        UNION ALL
        SELECT request_id, from_time, to_time, false, "timestamp", event_data
        FROM asked JOIN logged e ON jurisdiction = region AND list_contains(frameworks, framework)
        WHERE e.workspace_id IS NULL
    )
    WHERE coalesce("timestamp" >= from_time, true) AND coalesce("timestamp" < to_time, true)
)
SELECT request_id, workspace_id, count(*) FILTER (is_direct) AS direct_events,
       count(*) FILTER (NOT is_direct) AS notice_events,
       coalesce(sum(strlen(event_data)), 0)::BIGINT AS payload_bytes,
       min("timestamp") AS first_event_at, max("timestamp") AS last_event_at
FROM asked LEFT JOIN exported USING (request_id) GROUP BY ALL
