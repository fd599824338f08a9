WITH batches AS (
    SELECT *, json_extract_string(document, '$.message[*]') AS messages
    FROM json_responses WHERE feed = 'labor'
)
SELECT response_id, (generate_subscripts(messages, 1) - 1)::INT AS position, 'warning' AS severity,
    unnest(messages) AS message
FROM batches WHERE accepted
UNION ALL
SELECT response_id, -1, 'error',
    CASE WHEN NOT answered THEN 'request failed' WHEN document IS NULL THEN 'invalid body'
        ELSE coalesce(array_to_string(messages, '; '), '') END
FROM batches WHERE NOT accepted
