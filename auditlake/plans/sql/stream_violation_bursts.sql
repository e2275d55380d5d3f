-- uses: logged
WITH placed AS (
    SELECT workspace_id, severity,
           (floor(epoch("timestamp") / 900)::BIGINT - unnest([0, 1, 2, 3])) * 900 AS start_second
    FROM logged WHERE event_type = 'ViolationFound' AND workspace_id IS NOT NULL
)
SELECT workspace_id, to_timestamp(start_second) AS window_start,
       to_timestamp(start_second + 3600) AS window_end, count(*) AS violations,
       count(*) FILTER (severity IN ('HIGH', 'CRITICAL')) AS severe_violations
FROM placed GROUP BY ALL HAVING violations >= 5
