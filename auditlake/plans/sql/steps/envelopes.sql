-- Every delivery with its envelope as text. DuckDB's parser allows trailing commas and NaN, and
-- finds the first of a repeated key, so the syntax is checked again and members are read backwards.
WITH checked AS (
    SELECT *, coalesce(
        json_valid(message_value) AND regexp_matches(message_value, '^\s*\{')
        AND NOT regexp_matches(
            regexp_replace(message_value, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ), false) AS decoded
    FROM bus_messages
),
members AS (
    SELECT *, if(decoded, message_value, NULL) AS event_data,
           list_reverse(json_keys(if(decoded, message_value, NULL))) AS names,
           list_reverse(if(decoded, message_value, NULL) ->> '$.*') AS texts
    FROM checked
)
SELECT * EXCLUDE (names, texts),
       texts[list_position(names, 'event_id')] AS event_id,
       texts[list_position(names, 'event_version')] AS event_version,
       texts[list_position(names, 'event_type')] AS event_type,
       texts[list_position(names, 'platform')] AS platform,
       texts[list_position(names, 'timestamp')] AS timestamp_text,
       texts[list_position(names, 'correlation_id')] AS correlation_id,
       texts[list_position(names, 'user_id')] AS user_id,
       texts[list_position(names, 'workspace_id')] AS workspace_id
FROM members
