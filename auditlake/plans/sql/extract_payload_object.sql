SELECT event_id,
       if(kind = 'NULL', 'null', (event_data -> '$.jurisdiction')::VARCHAR) AS jurisdiction_json,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(kind) END AS json_kind,
       if(kind = 'OBJECT', list_sort(json_keys(event_data, '$.jurisdiction')), NULL) AS member_names
FROM (SELECT *, json_type(event_data, '$.jurisdiction') AS kind FROM audit_events)
