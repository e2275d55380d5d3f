-- uses: words
SELECT term, event_id, count(*) AS term_count
FROM words WHERE term IS NOT NULL AND event_id IS NOT NULL GROUP BY ALL
