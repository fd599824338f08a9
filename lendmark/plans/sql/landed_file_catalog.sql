WITH shaped AS (
    SELECT object_key,
        CASE WHEN object_key SIMILAR TO 'fred-data-raw/series_[a-z0-9_]+_\d{8}\.json' THEN 'macro'
            WHEN object_key SIMILAR TO 'bls-data-raw/series_[a-z0-9_]+_\d{8}\.json' THEN 'labor'
            WHEN object_key SIMILAR TO 'census-data-raw/[a-z0-9_]+_\d{8}\.csv' THEN 'formation'
            WHEN object_key SIMILAR TO 'sba-(7a|504)-raw/[a-z0-9_]+_asof_\d{6}_pulled_\d{8}\.csv'
                THEN 'loans'
            WHEN object_key SIMILAR TO 'sba-data-dictionary/[a-z0-9_]+_asof_\d{6}_pulled_\d{8}\.xlsx'
                THEN 'dictionary' END AS form,
        split_part(split_part(object_key, '/', 2), '.', 1) AS base,
        form IN ('loans', 'dictionary') AS has_vintage,
        CASE WHEN has_vintage THEN base[:-29] WHEN form = 'formation' THEN base[:-10]
            ELSE base[8:-10] END AS name,
        CASE WHEN has_vintage THEN try_strptime('20' || base[-22:-17], '%Y%m%d')::DATE END AS as_of,
        try_strptime(base[-8:], '%Y%m%d')::DATE AS pulled,
        split_part(object_key, '.', 2) AS file_format
    FROM landed_files
), known AS (
    SELECT *, rank() OVER (PARTITION BY form, name ORDER BY as_of DESC, pulled DESC) AS recency
    FROM shaped
    WHERE form IS NOT NULL AND pulled IS NOT NULL AND (as_of IS NOT NULL OR NOT has_vintage)
)
SELECT object_key, coalesce(form, 'unknown') AS feed, name, as_of, pulled, file_format,
    octet_length(body) AS n_bytes, n_bytes / 1048576 AS size_mb,
    coalesce(recency = 1, false) AS newest
FROM landed_files LEFT JOIN known USING (object_key)
