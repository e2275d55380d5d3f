-- uses: arrived
-- Each event from the bus with every active workspace, the `target`, that it affects.
SELECT e.*, w.workspace_id AS target
FROM arrived e JOIN workspaces w ON w.active AND w.workspace_id = e.workspace_id
UNION ALL
SELECT e.*, w.workspace_id
FROM arrived e JOIN workspaces w
  ON w.active AND w.jurisdiction = e.region AND list_contains(w.frameworks, e.framework)
WHERE e.workspace_id IS NULL
