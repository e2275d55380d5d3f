WITH RECURSIVE runs AS (
    SELECT h.workflow_id, p.workflow_id AS parent_workflow_id, e.event_type
    FROM workflow_history h
    LEFT JOIN audit_events e ON e.event_id = lower(h.trigger_event_id)
    LEFT JOIN workflow_history p ON p.workflow_id = e.correlation_id AND p.id != h.id
),
descent AS (
    SELECT workflow_id, workflow_id AS root, 0 AS depth, event_type AS root_trigger_type
    FROM runs WHERE parent_workflow_id IS NULL
    UNION ALL
    SELECT child.workflow_id, root, depth + 1, root_trigger_type
    FROM descent JOIN runs child ON child.parent_workflow_id = descent.workflow_id
)
SELECT workflow_id, parent_workflow_id, root AS root_workflow_id, depth, root_trigger_type,
       nullif(count(root) OVER (PARTITION BY root), 0) AS chain_size, root IS NULL AS in_loop
FROM runs LEFT JOIN descent USING (workflow_id)
