-- uses: matches
SELECT event_id, target AS workspace_id, event_type, match_kind FROM matches
