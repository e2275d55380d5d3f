SELECT workspace_id, name, user_id, frameworks, jurisdiction, len(modules)::INTEGER AS module_count,
       github_repo,
       (SELECT count(DISTINCT platform) FROM platform_integrations i
        WHERE enabled AND i.workspace_id = w.workspace_id) AS active_integrations,
       (SELECT count(DISTINCT event_type) FROM event_subscriptions s
        WHERE enabled AND s.workspace_id = w.workspace_id) AS active_subscriptions
FROM workspaces w WHERE active
