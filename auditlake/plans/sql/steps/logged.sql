-- The audit log with its standard payload fields and UTC day.
SELECT *,
       event_data ->> '$.workspace_id' AS workspace_id,
       event_data ->> '$.jurisdiction.framework' AS framework,
       event_data ->> '$.jurisdiction.region' AS region,
       event_data ->> '$.risk_context.change_severity' AS severity,
       make_timestamp(epoch_us("timestamp"))::DATE AS event_date
FROM audit_events
