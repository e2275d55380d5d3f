-- uses: logged
SELECT event_id, event_type, platform, "timestamp", correlation_id, workspace_id, framework,
       severity, row_number() OVER (ORDER BY "timestamp" DESC, event_id DESC) AS recency_rank
FROM logged WHERE "timestamp" >= TIMESTAMPTZ '2025-03-25 00:00:00+00'
