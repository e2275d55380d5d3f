-- uses: rule_trials, rule_actions
SELECT event_id, target AS workspace_id, rule_id, action_position, action_type, action_platform
FROM rule_trials JOIN rule_actions USING (rule_id) WHERE enabled AND passes
