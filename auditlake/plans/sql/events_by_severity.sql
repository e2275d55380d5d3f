-- uses: logged
SELECT event_id, event_type, platform, "timestamp", severity, workspace_id, framework
FROM logged WHERE severity IN ('HIGH', 'CRITICAL')
