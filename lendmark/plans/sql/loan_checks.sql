-- Every check made on a loan entry.
WITH entries AS (
    SELECT *, n_bytes / 1048576 AS mb,
        coalesce(mb >= min_mb, true) AND coalesce(mb <= max_mb, true) AS fits,
        coalesce(n_rows >= min_rows, true) AS enough,
        [
            coalesce(rtrim(rtrim(bound::VARCHAR::DECIMAL(38, 26)::VARCHAR, '0'), '.'), 'None')
            FOR bound IN [min_mb, max_mb]
        ] AS bounds
    FROM expected_files LEFT JOIN csv_outlines USING (object_key)
    WHERE feed = 'loans'
), listed AS (
    SELECT *, [
        ('file_exists', mb IS NOT NULL,
            if(mb IS NULL, 'file missing for today''s pull date', 'OK')),
        ('file_size', fits, format('{:.1f} MB', mb)
            || if(fits, '', format(' (expected {}-{} MB)', bounds[1], bounds[2]))),
        ('readable', header IS NOT NULL,
            coalesce(len(header) || ' columns parsed', 'stream read failed')),
        ('row_count', enough, if(enough, format('{:,} rows', n_rows),
            format('only {:,} rows (expected ≥{:,})', n_rows, min_rows))),
        ('schema', len(lacking) = 0, if(len(lacking) = 0, 'OK (all shared core columns present)',
            'missing core columns: [''' || array_to_string(lacking, ''', ''') || ''']'))
    ]::STRUCT(check_name VARCHAR, passed BOOLEAN, message VARCHAR)[] AS checks,
    CASE WHEN mb IS NULL THEN 1 WHEN header IS NULL THEN 3 ELSE 5 END AS n_made
    FROM entries
)
SELECT run_date, feed, entity, ord, mb IS NULL AS missing,
    unnest(checks[:n_made], recursive := true)
FROM listed
