WITH days AS (
    SELECT DISTINCT regexp_extract(object_key, '_(\d{8})\.[a-z]+$', 1) AS stamp FROM landed_files
), awaited AS (
    SELECT feed, try_strptime(stamp, '%Y%m%d')::DATE AS pulled,
        CASE feed
            WHEN 'macro' THEN 'fred-data-raw/series_' || lower(entity) || '_' || stamp || '.json'
            WHEN 'labor' THEN 'bls-data-raw/series_' || lower(entity) || '_' || stamp || '.json'
            WHEN 'formation' THEN 'census-data-raw/' || entity || '_' || stamp || '.csv'
            WHEN 'loans' THEN prefix || '/' || entity || '_asof_251231_pulled_' || stamp || '.csv'
        END AS object_key
    FROM feed_manifest, days
    WHERE pulled IS NOT NULL
)
SELECT feed, pulled, count(*) AS expected, count(landed_at) AS arrived, expected = arrived AS ready,
    max(landed_at) AS last_landed_at
FROM awaited LEFT JOIN landed_files USING (object_key)
GROUP BY feed, pulled
HAVING arrived > 0
