SELECT event_id, s.id AS snapshot_id, if(e.id IS NULL, 'removed', 'altered') AS finding,
       if(e.id IS NULL, [],
          if(s.correlation_id IS DISTINCT FROM e.correlation_id, ['correlation_id'], [])
          || if(s.created_at != e.created_at, ['created_at'], [])
          || if(s.event_data != e.event_data, ['event_data'], [])
          || if(s.event_type != e.event_type, ['event_type'], [])
          || if(s.event_version != e.event_version, ['event_version'], [])
          || if(s.id != e.id, ['id'], [])
          || if(s.platform != e.platform, ['platform'], [])
          || if(s."timestamp" != e."timestamp", ['timestamp'], [])
          || if(s.user_id IS DISTINCT FROM e.user_id, ['user_id'], [])) AS changed_columns
FROM audit_snapshot s LEFT JOIN audit_events e USING (event_id)
WHERE e.id IS NULL OR len(changed_columns) > 0
