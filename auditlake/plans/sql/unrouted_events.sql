-- uses: logged, matches, subscribed
SELECT event_id, event_type, platform,
       CASE WHEN e.workspace_id IS NOT NULL AND w.id IS NULL THEN 'unknown_workspace'
            WHEN NOT w.active THEN 'inactive_workspace'
            WHEN e.workspace_id IS NULL AND (framework IS NULL OR region IS NULL) THEN 'no_scope'
            WHEN event_id NOT IN (SELECT event_id FROM matches) THEN 'no_workspace'
            WHEN event_id NOT IN (SELECT event_id FROM subscribed) THEN 'no_subscription'
            ELSE 'filtered' END AS reason
FROM logged e LEFT JOIN workspaces w ON w.workspace_id = e.workspace_id
WHERE event_id NOT IN (SELECT event_id FROM subscribed WHERE passes)
