-- The landed JSON files; kind is null if one is invalid. Of a repeated key the last counts.
WITH parsed AS (
    SELECT object_key, try(decode(body)) AS text, starts_with(text, chr(65279)) AS has_bom,
        try_cast(if(has_bom, text[2:], text) AS JSON) AS document,
        list_reverse(json_keys(document)) AS names,
        list_reverse(json_extract(document, '$.*')) AS contents,
        if(object_key LIKE 'fred-data-raw/%', 'observations', 'data') AS list_name
    FROM landed_files WHERE object_key LIKE '%.json'
)
SELECT object_key, true AS found, has_bom, json_type(document) AS kind,
    json_extract_string(contents[list_position(names, 'series_id')], '$') AS series_id,
    contents[list_position(names, list_name)] AS listed,
    coalesce(listed::VARCHAR IN ('null', '[]', '{}', '""', '0', 'false'), true) AS is_empty,
    json_extract(listed, '$[*]') AS items
FROM parsed
