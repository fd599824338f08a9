WITH files AS (
    SELECT *, if(has_bom, 0, coalesce(len(items), 0)) AS n_items
    FROM landed_file_catalog JOIN series_snapshots USING (object_key)
    WHERE feed = 'macro'
)
SELECT object_key, place::INT AS position, pulled, series_id,
    json_extract_string(item, 'date') AS date_text,
    json_extract_string(item, 'value') AS value_text, NULL AS problem
FROM (
    SELECT object_key, pulled, series_id, unnest(items) AS item, unnest(range(n_items)) AS place
    FROM files WHERE n_items > 0
)
UNION ALL
SELECT object_key, -1, pulled, NULL, NULL, NULL,
    if(kind IS NULL OR has_bom, 'invalid_json', 'no_observations')
FROM files WHERE n_items = 0
