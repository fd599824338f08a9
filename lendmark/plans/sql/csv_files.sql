-- The landed CSV files as text, with the patterns of a field and of a strictly read line.
SELECT object_key, body, decode(body, 'replace') AS text,
    '(?:"(?:[^"]|"")*(?:"|\z))?(?:[^",\r\n][^,\r\n]*)?' AS field,
    field || '(?:,' || field || ')*\r*(?:\n|\z)' AS line
FROM landed_files WHERE object_key LIKE '%.csv'
