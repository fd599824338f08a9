-- The verdicts on the formation entries. Each longest start of a UTF-8 sequence is one character.
WITH measured AS (
    SELECT *,
        len(regexp_extract_all(hex(body),
            '(?:C[2-9A-F]|D.)[89AB].|(?:E0[AB]|ED[89]|E[1-9A-CEF][89AB]).(?:[89AB].)?'
            || '|(?:F0[9AB]|F[1-3][89AB]|F48).(?:[89AB].){0,2}|..')) AS n_chars,
        [record FOR record IN regexp_extract_all(text, line) IF record <> ''] AS records,
        len(records) - 1 AS n_rows,
        if(trim(records[1], e'\r\n') = '', 0,
            len(regexp_extract_all(',' || records[1], ',' || field))) AS n_columns,
        list_max([length(trim(value, '"')) FOR value IN regexp_extract_all(text, field)]) AS longest
    FROM expected_files LEFT JOIN csv_files USING (object_key)
    WHERE feed = 'formation'
), judged AS (
    SELECT *, CASE
        WHEN body IS NULL THEN 'file missing for today''s run'
        WHEN n_chars < 100 THEN format('file too small ({} bytes)', n_chars)
        WHEN NOT regexp_full_match(text, '(?:' || line || ')*') OR longest > 131072
            THEN 'CSV parse error'
        WHEN n_rows < 1 THEN 'file has no data rows'
        WHEN n_rows < min_rows THEN format('only {} rows (expected ≥{})', n_rows, min_rows)
    END AS failure
    FROM measured
)
SELECT run_date, feed, entity, ord, label, body IS NULL AS missing, failure IS NULL AS passed,
    coalesce(failure, format('{:,} rows, {} columns', n_rows, n_columns)) AS message
FROM judged
