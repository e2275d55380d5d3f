-- uses: logged
SELECT event_id, workspace_id, framework, region, severity FROM logged
