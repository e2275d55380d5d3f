-- Each distinct filter or condition as a list of JSON pointers and allowed strings. The list is
-- null if the text is no object.
SELECT conditions, CASE WHEN json_type(conditions) = 'OBJECT' THEN [
        {
            'pointer': '/' || replace(replace(replace(member[1], '~', '~0'), '/', '~1'), '.', '/'),
            'allowed': [
                json_extract_string(item, '$') FOR item IN json_extract(member[2], '$[*]')
                IF json_type(item) = 'VARCHAR'
            ]
        }
        FOR member IN list_zip(json_keys(conditions), json_extract(conditions, '$.*'))
    ] END AS tests
FROM (
    SELECT conditions FROM automation_rules
    UNION SELECT coalesce(filters, '{}') FROM event_subscriptions
)
