SELECT run_id, feed, count(*) AS attempted, count(*) FILTER (bad) AS failed,
    coalesce(string_agg(coalesce(entity, '?'), ',' ORDER BY response_id) FILTER (bad), '')
        AS failed_entities,
    (failed > 0)::INT AS exit_code, min(received_at) AS started_at, max(received_at) AS ended_at,
    started_at::DATE <> ended_at::DATE AS crossed_midnight
FROM downloads
GROUP BY run_id, feed
