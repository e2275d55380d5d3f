-- uses: logged_runs
SELECT workflow_id,
       CASE WHEN h.id IS NULL THEN 'missing_in_history' WHEN r.status IS NULL THEN 'missing_in_log'
            ELSE 'status_differs' END AS finding,
       h.status AS history_status,
       if(r.status IN ('started', 'in_progress'), 'open', r.status) AS log_status
FROM workflow_history h FULL JOIN logged_runs r USING (workflow_id)
WHERE (h.status = r.status OR log_status = 'open' AND h.status IN ('started', 'in_progress'))
    IS NOT TRUE
