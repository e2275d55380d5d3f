-- uses: logged, matches, subscribed, rule_trials
WITH affected AS (
    SELECT event_id, target, owner,
           (event_id, target) IN (SELECT (event_id, target) FROM subscribed WHERE passes) AS hears,
           (event_id, target) IN (
               SELECT (event_id, target) FROM rule_trials WHERE enabled AND passes) AS reacts
    FROM matches
)
SELECT event_id, framework, region, severity, count(target) AS affected_workspaces,
       count(DISTINCT owner) AS affected_owners, count(*) FILTER (hears) AS notified_workspaces,
       count(*) FILTER (reacts) AS reacting_workspaces,
       count(*) FILTER (NOT hears AND NOT reacts) AS uncovered_workspaces
FROM logged LEFT JOIN affected USING (event_id)
WHERE event_type = 'RegulatoryUpdate' GROUP BY ALL
