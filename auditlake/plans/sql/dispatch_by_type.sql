-- uses: logged, handled_types
SELECT event_id, event_type,
       CASE WHEN event_type IN ('RegulatoryUpdate', 'LawFetched') THEN 'regulatory'
            WHEN event_type IN ('ViolationFound', 'GapIdentified') THEN 'finding'
            ELSE 'audit' END AS handler_name,
       CASE handler_name WHEN 'regulatory' THEN framework WHEN 'finding' THEN severity
            ELSE platform END AS detail
FROM logged JOIN handled_types USING (event_type)
