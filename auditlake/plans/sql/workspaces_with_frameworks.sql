SELECT workspace_id, name, jurisdiction,
       list_sort(list_intersect(frameworks, ['HELDRA', 'TRUVEK2'])) AS matched_frameworks,
       list_has_all(frameworks, ['HELDRA', 'TRUVEK2']) AS has_all
FROM workspaces WHERE active AND list_has_any(frameworks, ['HELDRA', 'TRUVEK2'])
