-- uses: word_matches
SELECT search_id, event_id, hit_count FROM word_matches
