-- uses: logged
SELECT platform, event_type, event_date, count(*) AS event_count,
       count(DISTINCT correlation_id) AS workflow_count
FROM logged GROUP BY ALL
