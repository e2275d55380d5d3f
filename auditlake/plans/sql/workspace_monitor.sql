-- uses: arrived_matches, condition_tests, rule_actions
WITH trials AS (
    SELECT event_id, target, r.id AS rule_id, priority, coalesce(len([
        test FOR test IN tests
        IF list_contains(test.allowed, json_extract_string(event_data, test.pointer)) IS NOT TRUE
    ]) = 0, false) AS passes
    FROM arrived_matches m
    JOIN automation_rules r ON r.enabled AND r.workspace_id = target AND r.event_type = m.event_type
    JOIN condition_tests USING (conditions)
),
fired AS (
    SELECT *, row_number() OVER (
        PARTITION BY event_id, target ORDER BY priority DESC NULLS FIRST, rule_id) AS rule_rank
    FROM trials WHERE passes
)
SELECT event_id, target AS workspace_id, rule_id, rule_rank::INTEGER AS rule_rank, action_position,
       action_type, action_platform
FROM fired JOIN rule_actions USING (rule_id)
