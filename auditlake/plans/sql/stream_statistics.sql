-- uses: logged, arrived
SELECT platform, event_type, event_date, count(*) AS event_count,
       count(DISTINCT correlation_id) AS workflow_count
FROM (FROM logged UNION ALL BY NAME FROM arrived ANTI JOIN audit_events USING (event_id))
GROUP BY ALL
