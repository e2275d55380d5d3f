-- uses: logged
-- Each logged event with every active workspace, the `target`, that it affects.
SELECT e.*, w.workspace_id AS target, w.user_id AS owner, 'direct' AS match_kind
FROM logged e JOIN workspaces w ON w.active AND w.workspace_id = e.workspace_id
UNION ALL
SELECT e.*, w.workspace_id, w.user_id, 'jurisdiction'
FROM logged e JOIN workspaces w
  ON w.active AND w.jurisdiction = e.region AND list_contains(w.frameworks, e.framework)
WHERE e.workspace_id IS NULL
