-- uses: logged, matches
SELECT m.event_id, target AS workspace_id, m."timestamp" AS announced_at,
       s.event_id AS spec_event_id, s."timestamp" AS regenerated_at,
       epoch_us(s."timestamp") - epoch_us(m."timestamp") AS delay_micros, s.id IS NULL AS is_stale
FROM matches m
LEFT JOIN (FROM logged WHERE event_type IN ('SpecGenerated', 'SpecUpdated')) s
  ON s.workspace_id = target AND s."timestamp" >= m."timestamp"
WHERE m.event_type = 'RegulatoryUpdate'
QUALIFY row_number() OVER (PARTITION BY m.event_id, target ORDER BY s."timestamp", s.id) = 1
