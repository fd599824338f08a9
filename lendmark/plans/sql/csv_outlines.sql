-- What the first line and the line feeds say about each CSV file.
WITH first_lines AS (
    SELECT *, len(string_split(body::VARCHAR, '\x0A')) - 1 AS line_feeds,
        regexp_replace(split_part(text, e'\n', 1), '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS first_line
    FROM csv_files
)
SELECT object_key, octet_length(body) AS n_bytes,
    CASE WHEN line_feeds = 0 THEN []
        WHEN first_line <> '' AND regexp_full_match(first_line, line) THEN [
            if(name LIKE ',"%',
                replace(regexp_replace(name, '^,"((?:[^"]|"")*)"?', '\1'), '""', '"'), name[2:])
            FOR name IN regexp_extract_all(',' || first_line, ',' || field)
        ] END AS header,
    if(header IS NULL, NULL, greatest(line_feeds - 1, 0)) AS n_rows,
    [
        'asofdate', 'program', 'borrname', 'borrstate', 'borrzip', 'grossapproval', 'approvaldate',
        'firstdisbursementdate', 'naicscode', 'naicsdescription', 'projectstate', 'projectcounty',
        'businesstype', 'loanstatus', 'jobssupported'
    ] AS core_columns,
    if(header IS NULL, NULL,
        [name FOR name IN core_columns IF NOT list_contains(header, name)]) AS lacking
FROM first_lines
