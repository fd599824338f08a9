WITH attempts AS (
    SELECT *, NOT answered OR entity IS NULL OR document IS NULL AS bad,
        sum(bad::INT) OVER (PARTITION BY run_id ORDER BY response_id) AS errors
    FROM json_responses WHERE feed = 'macro'
), keyed AS (
    SELECT *, CASE WHEN errors = 0 THEN
        'fred-data-raw/series_' || lower(entity) || strftime(received_at, '_%Y%m%d.json')
    END AS object_key
    FROM attempts
)
SELECT response_id, entity,
    CASE WHEN errors = 1 AND bad THEN 'failed'
        WHEN errors > 0 THEN 'skipped'
        WHEN 1 = row_number() OVER (
            PARTITION BY object_key ORDER BY received_at DESC, response_id DESC) THEN 'landed'
        ELSE 'replaced' END AS outcome,
    object_key,
    CASE WHEN errors = 0
        THEN coalesce(json_array_length(document, '$.observations'), 0)::BIGINT END AS n_observations
FROM keyed
