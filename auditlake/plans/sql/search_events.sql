-- uses: word_matches
SELECT search_id, event_id, event_type, "timestamp", hit_count
FROM word_matches JOIN audit_events USING (event_id)
