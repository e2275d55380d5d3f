-- uses: envelopes, handled_types
-- Every delivery with its typed values and the first rule that it breaks.
WITH typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(event_id,
                 '[[:xdigit:]]{8}(-[[:xdigit:]]{4}){3}-[[:xdigit:]]{12}')
             THEN lower(event_id) END AS uuid,
        CASE WHEN regexp_full_match(event_version, '[+-]?[0-9]+')
             THEN try_cast(event_version AS INTEGER) END AS version,
        CASE WHEN timestamp_text >= '0001' AND regexp_full_match(timestamp_text,
                 '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,9})?'
                 || '(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))')
             THEN try_cast(regexp_replace(timestamp_text, '(\.\d{6})\d+', '\1') AS TIMESTAMPTZ)
        END AS instant
    FROM envelopes
)
SELECT *,
    CASE WHEN NOT decoded THEN 'decode'
         WHEN event_type IS NULL OR event_type NOT IN (FROM handled_types) THEN 'unhandled'
         WHEN event_id IS NULL OR event_version IS NULL OR platform IS NULL THEN 'required'
         WHEN uuid IS NULL OR version IS NULL OR (timestamp_text IS NOT NULL AND instant IS NULL)
             THEN 'type'
         WHEN length(rtrim(platform, ' ')) > 50 OR length(rtrim(correlation_id, ' ')) > 255
             OR length(rtrim(user_id, ' ')) > 255 THEN 'length'
    END AS fault
FROM typed
