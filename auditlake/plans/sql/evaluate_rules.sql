-- uses: rule_trials
SELECT event_id, target AS workspace_id, rule_id, rule_name, priority,
       row_number() OVER (
           PARTITION BY event_id, target ORDER BY priority DESC NULLS FIRST, rule_id
       )::INTEGER AS rule_rank
FROM rule_trials WHERE enabled AND passes
