SELECT 'bls-data-raw/series_' || lower(series_id) || strftime(received_at, '_%Y%m%d.json')
        AS object_key,
    series_id, response_id, received_at AS extracted_at, n_items
FROM delivered_labor_series
WHERE series_id IN (SELECT entity FROM feed_manifest WHERE feed = 'labor')
QUALIFY 1 = row_number() OVER (
    PARTITION BY object_key ORDER BY received_at DESC, response_id DESC, place DESC)
