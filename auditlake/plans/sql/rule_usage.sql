-- uses: rule_trials
SELECT r.id AS rule_id, r.workspace_id, r.enabled, count(t.event_id) AS candidate_events,
       count(*) FILTER (passes) AS matching_events,
       min("timestamp") FILTER (passes) AS first_match_at,
       max("timestamp") FILTER (passes) AS last_match_at
FROM automation_rules r LEFT JOIN rule_trials t ON t.rule_id = r.id GROUP BY ALL
