-- uses: matches
SELECT i.id AS integration_id, event_id, i.workspace_id, i.platform, "timestamp",
       row_number() OVER (PARTITION BY i.id ORDER BY "timestamp", m.id) AS queue_position
FROM platform_integrations i JOIN matches m ON m.target = i.workspace_id AND m.platform = i.platform
WHERE enabled AND coalesce("timestamp" > last_sync, true)
