WITH payloads AS (
    SELECT 'macro' AS feed, series_id AS entity, pulled, payload_id FROM raw_macro
    UNION ALL
    SELECT 'labor', series_id, pulled, payload_id FROM raw_labor
), newest AS (
    SELECT * FROM payloads
    QUALIFY row_number() OVER (PARTITION BY feed, entity ORDER BY pulled DESC, payload_id DESC) = 1
), latest AS (
    SELECT feed, payload_id, max(obs_date) AS latest_date FROM series_items GROUP BY ALL
)
SELECT entity, feed, pulled, latest_date, (pulled - latest_date)::INT AS age_days,
    CASE WHEN pulled IS NULL THEN 'missing' WHEN latest_date IS NULL THEN 'empty'
        WHEN age_days > max_age_days THEN 'stale' ELSE 'fresh' END AS freshness
FROM feed_manifest
LEFT JOIN newest USING (feed, entity)
LEFT JOIN latest USING (feed, payload_id)
WHERE feed IN ('macro', 'labor')
