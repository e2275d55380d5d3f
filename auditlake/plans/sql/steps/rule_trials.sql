-- uses: matches, condition_tests
-- Each match with every rule that it reaches, and whether the conditions pass.
SELECT m.*, r.id AS rule_id, r.rule_name, r.priority, r.enabled, coalesce(len([
    test FOR test IN tests
    IF list_contains(test.allowed, json_extract_string(event_data, test.pointer)) IS NOT TRUE
]) = 0, false) AS passes
FROM matches m
JOIN automation_rules r ON r.workspace_id = m.target AND r.event_type = m.event_type
JOIN condition_tests USING (conditions)
