-- Each manifest entry on each day of the default backfill, with the key of its file.
SELECT *, CASE feed
        WHEN 'macro' THEN 'fred-data-raw/series_' || lower(entity) || '_' || stamp || '.json'
        WHEN 'labor' THEN 'bls-data-raw/series_' || lower(entity) || '_' || stamp || '.json'
        WHEN 'formation' THEN 'census-data-raw/' || entity || '_' || stamp || '.csv'
        WHEN 'loans' THEN prefix || '/' || entity || '_asof_251231_pulled_' || stamp || '.csv'
    END AS object_key
FROM (
    SELECT *, strftime(run_date, '%Y%m%d') AS stamp
    FROM (SELECT *, DATE '2026-05-03' + unnest([0, 1, 2, 3]) AS run_date FROM feed_manifest)
)
