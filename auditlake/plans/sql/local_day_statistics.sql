SELECT zone_name, timezone(zone_name, "timestamp")::DATE AS event_date, platform,
       count(*) AS event_count, count(DISTINCT correlation_id) AS workflow_count
FROM (
    SELECT *, unnest(['America/New_York', 'Europe/Berlin', 'Asia/Kolkata']) AS zone_name
    FROM audit_events
)
GROUP BY ALL
