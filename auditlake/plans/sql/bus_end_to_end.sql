-- uses: logged, handled_types
WITH accepted AS (
    SELECT DISTINCT outbox_id, left(platform, 50) AS platform, event_type,
           make_timestamp(epoch_us(occurred_at))::DATE AS event_date,
           left(correlation_id, 255) AS correlation_id
    FROM platform_outbox o JOIN handled_types USING (event_type)
    WHERE epoch_us(occurred_at) >= 0 AND length(rtrim(o.platform, ' ')) <= 50
      AND coalesce(length(rtrim(o.correlation_id, ' ')), 0) <= 255
      AND coalesce(length(rtrim(user_id, ' ')), 0) <= 255
)
SELECT platform, event_type, event_date, count(*) AS event_count,
       count(DISTINCT correlation_id) AS workflow_count, count(outbox_id) AS new_events
FROM (FROM logged UNION ALL BY NAME FROM accepted)
GROUP BY ALL
