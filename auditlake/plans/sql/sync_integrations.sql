-- uses: matches
WITH sent AS (
    SELECT i.id, count(*) AS events, max("timestamp") AS latest,
           TIMESTAMPTZ '2025-04-01 00:00:00+00' AS sent_at
    FROM platform_integrations i
    JOIN matches m ON m.target = i.workspace_id AND m.platform = i.platform
    WHERE enabled AND coalesce("timestamp" > last_sync, true) AND "timestamp" <= sent_at
    GROUP BY i.id
)
SELECT id, workspace_id, platform, enabled, coalesce(latest, last_sync) AS last_sync,
       coalesce(sent_at, updated_at) AS updated_at, coalesce(events, 0) AS events_sent
FROM platform_integrations LEFT JOIN sent USING (id)
