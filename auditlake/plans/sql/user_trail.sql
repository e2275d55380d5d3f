-- uses: logged
SELECT request_id,
       row_number() OVER (PARTITION BY request_id ORDER BY "timestamp", id) AS step_number,
       user_id, event_id, event_type, platform, "timestamp", workspace_id
FROM lookup_requests JOIN logged ON user_id = lookup_value
WHERE lookup_kind = 'user'
  AND coalesce("timestamp" >= from_time, true) AND coalesce("timestamp" < to_time, true)
