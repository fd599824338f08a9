SELECT object_key, lag(object_key) OVER pulls AS previous_key, n_bytes,
    lag(n_bytes) OVER pulls AS previous_bytes,
    CASE WHEN body = lag(body) OVER pulls THEN 'identical'
        WHEN n_bytes < previous_bytes / 2 THEN 'shrunk'
        WHEN n_bytes > previous_bytes * 2 THEN 'swollen' ELSE 'changed' END AS verdict
FROM landed_file_catalog JOIN landed_files USING (object_key)
WHERE feed NOT IN ('unknown', 'dictionary')
WINDOW pulls AS (PARTITION BY feed, name ORDER BY as_of, pulled, object_key)
QUALIFY previous_key IS NOT NULL
