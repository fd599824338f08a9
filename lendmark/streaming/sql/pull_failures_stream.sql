SELECT feed, date_trunc('hour', received_at) AS hour_start, count(*) AS responses,
    count(*) FILTER (http_status IS NULL) AS timeouts,
    count(*) FILTER (http_status >= 400) AS http_errors,
    coalesce(sum(octet_length(body)) FILTER (http_status < 400), 0)::BIGINT AS n_bytes
FROM source_responses
GROUP BY ALL
