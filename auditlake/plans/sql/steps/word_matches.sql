-- uses: words
-- Each word search with the events that have all its terms.
WITH wanted AS (
    SELECT search_id, term, count(*) OVER (PARTITION BY search_id) AS needed
    FROM (SELECT DISTINCT search_id, term FROM words WHERE search_mode = 'words')
    WHERE term IS NOT NULL
)
SELECT wanted.search_id, event_id, count(*) AS hit_count
FROM wanted JOIN words USING (term)
WHERE event_id IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT term) = max(needed)
