-- Each change request once, with the ids that its row data names if that is one strict object.
WITH readable AS (
    SELECT DISTINCT *, if(
        json_valid(row_data) AND NOT regexp_matches(
            regexp_replace(row_data, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
        ), row_data, NULL) AS document
    FROM change_requests
)
SELECT *, texts[list_position(names, 'workspace_id')] AS workspace_id,
       texts[list_position(names, 'event_id')] AS event_id
FROM (
    SELECT *, list_reverse(json_keys(document)) AS names, list_reverse(document ->> '$.*') AS texts
    FROM readable
)
