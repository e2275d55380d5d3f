-- uses: words
WITH pieces AS (
    SELECT *, list_distinct([
        substring('  ' || word || ' ', start, 3) FOR start IN range(1, length(word) + 2)
    ]) AS trigrams
    FROM (SELECT DISTINCT search_id, search_mode, word FROM words)
),
trigrams AS (SELECT *, len(trigrams) AS size, unnest(trigrams) AS trigram FROM pieces),
alike AS (
    SELECT asked.search_id, seen.word, count(*) / (asked.size + seen.size - count(*)) AS similarity
    FROM trigrams asked JOIN trigrams seen USING (trigram)
    WHERE asked.search_mode = 'fuzzy' AND seen.search_id IS NULL
    GROUP BY asked.search_id, asked.word, asked.size, seen.word, seen.size
)
SELECT alike.search_id, event_id, word AS matched_word, similarity
FROM alike JOIN words USING (word)
WHERE similarity >= 0.3 AND event_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY alike.search_id, event_id ORDER BY similarity DESC, word) = 1
