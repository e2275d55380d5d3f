SELECT request_id, workflow_id, workspace_id, workflow_type, status, started_at, completed_at,
       error_message
FROM (
    FROM lookup_requests JOIN workflow_history ON workflow_id = lookup_value
    WHERE lookup_kind = 'correlation'
    UNION ALL
    FROM lookup_requests JOIN workflow_history ON workspace_id = lookup_value
    WHERE lookup_kind = 'workspace' AND status IN ('started', 'in_progress', 'failed')
      AND coalesce(started_at >= from_time, true) AND coalesce(started_at < to_time, true)
)
