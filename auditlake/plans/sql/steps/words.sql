-- Every word of every payload and saved search, with its term; that is null for a stop word.
WITH split AS (
    SELECT * EXCLUDE (content), unnest(regexp_extract_all(lower(content), '[\p{L}\p{Nd}]+')) AS word
    FROM (
        SELECT event_id, event_data AS content FROM audit_events
        UNION ALL BY NAME SELECT search_id, search_mode, search_text AS content FROM saved_searches
    )
)
SELECT *, CASE WHEN word NOT IN ('a', 'an', 'and', 'at', 'by', 'for', 'from', 'in', 'is', 'of',
                                 'on', 'or', 'the', 'to', 'with')
               THEN regexp_replace(word, '(...)(ing|ed|s)$', '\1') END AS term
FROM split
