-- The formation and loan downloads with their keys and outcomes.
WITH attempts AS (
    SELECT *, http_status IS NULL OR http_status >= 400 OR entity IS NULL
            OR (feed = 'loans' AND as_of IS NULL) AS bad,
        entity || '_asof_' || as_of || strftime(received_at, '_pulled_%Y%m%d') AS loan_name,
        CASE WHEN bad THEN NULL
            WHEN feed = 'formation'
                THEN 'census-data-raw/' || entity || strftime(received_at, '_%Y%m%d.csv')
            WHEN contains(entity, 'dictionary') THEN 'sba-data-dictionary/' || loan_name || '.xlsx'
            WHEN starts_with(entity, 'foia_504') THEN 'sba-504-raw/' || loan_name || '.csv'
            ELSE 'sba-7a-raw/' || loan_name || '.csv' END AS object_key,
        CASE WHEN NOT bad THEN coalesce(body, ''::BLOB) END AS content
    FROM source_responses WHERE feed IN ('formation', 'loans')
)
SELECT response_id, run_id, feed, entity, received_at, bad, object_key,
    CASE WHEN bad THEN 'failed'
        WHEN 1 = row_number() OVER (
            PARTITION BY object_key ORDER BY received_at DESC, response_id DESC) THEN 'landed'
        ELSE 'replaced' END AS outcome,
    octet_length(content) AS n_bytes, sha256(content) AS sha256,
    NOT bool_or(bad) OVER (PARTITION BY feed, run_id) AS run_ok
FROM attempts
