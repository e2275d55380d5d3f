-- The actions of each rule whose platform has an enabled integration in the rule's workspace.
WITH elements AS (
    SELECT id, workspace_id, unnest(actions -> '$[*]') AS element,
           generate_subscripts(json_extract(actions, '$[*]'), 1) AS place
    FROM automation_rules
)
SELECT e.id AS rule_id, place::INTEGER AS action_position, element ->> '$.type' AS action_type,
       element ->> '$.platform' AS action_platform
FROM elements e SEMI JOIN platform_integrations i
  ON i.enabled AND i.workspace_id = e.workspace_id AND i.platform = (element ->> '$.platform')
