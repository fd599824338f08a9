-- The macro and labor responses; document is null unless the body is a JSON object.
SELECT * EXCLUDE (body, parsed), CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS document,
    coalesce(http_status < 400, false) AS answered,
    coalesce(answered AND (document ->> 'status') = 'REQUEST_SUCCEEDED', false) AS accepted
FROM (
    SELECT *, try_cast(try(decode(body)) AS JSON) AS parsed
    FROM source_responses WHERE feed IN ('macro', 'labor')
)
