-- uses: logged
WITH activity AS (
    SELECT workspace_id, max("timestamp") AS last_event_at,
           max("timestamp") FILTER (event_type = 'AuditCompleted') AS last_audit_at,
           count(*) FILTER (recent AND event_type = 'ViolationFound') AS violations,
           count(*) FILTER (recent AND event_type = 'GapIdentified') AS gaps,
           count(*) FILTER (recent AND event_type IN ('ViolationFound', 'GapIdentified')
                            AND severity IN ('HIGH', 'CRITICAL')) AS severe,
           list(framework) FILTER (recent AND event_type = 'AuditCompleted') AS audited
    FROM (SELECT *, "timestamp" >= TIMESTAMPTZ '2025-03-02 00:00:00+00' AS recent FROM logged)
    WHERE "timestamp" < TIMESTAMPTZ '2025-04-01 00:00:00+00'
    GROUP BY ALL
)
SELECT workspace_id, last_event_at, last_audit_at, coalesce(violations, 0) AS violations,
       coalesce(gaps, 0) AS gaps, coalesce(severe, 0) AS severe_findings,
       list_sort([f FOR f IN list_distinct(frameworks) IF list_contains(audited, f) IS NOT TRUE])
           AS unaudited_frameworks,
       (SELECT count(*) FROM workflow_history h
        WHERE h.workspace_id = w.workspace_id AND status = 'failed'
          AND started_at >= TIMESTAMPTZ '2025-03-02 00:00:00+00'
          AND started_at < TIMESTAMPTZ '2025-04-01 00:00:00+00') AS failed_runs
FROM workspaces w LEFT JOIN activity USING (workspace_id) WHERE active
