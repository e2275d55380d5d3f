-- uses: matches, condition_tests
-- Each match with the enabled subscription that it reaches, and whether the filters pass.
SELECT m.*, s.id AS subscription_id, coalesce(len([
    test FOR test IN tests
    IF list_contains(test.allowed, json_extract_string(event_data, test.pointer)) IS NOT TRUE
]) = 0, false) AS passes
FROM matches m
JOIN event_subscriptions s
  ON s.enabled AND (s.workspace_id, s.event_type, s.platform) = (m.target, m.event_type, m.platform)
JOIN condition_tests ON conditions = coalesce(s.filters, '{}')
