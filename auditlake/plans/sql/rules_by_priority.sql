SELECT id AS rule_id, workspace_id, event_type, rule_name, priority,
       row_number() OVER (
           PARTITION BY workspace_id, event_type ORDER BY priority DESC NULLS FIRST, id
       )::INTEGER AS rule_rank,
       row_number() OVER (ORDER BY priority DESC NULLS FIRST, id) AS overall_rank
FROM automation_rules WHERE enabled
