-- Each series of each accepted labor batch.
SELECT response_id, received_at, place, series ->> 'seriesID' AS series_id,
    coalesce(json_array_length(series, '$.data'), 0)::BIGINT AS n_items
FROM (
    SELECT response_id, received_at, unnest(listed) AS series,
        generate_subscripts(listed, 1) AS place
    FROM (SELECT *, json_extract(document, '$.Results.series[*]') AS listed FROM json_responses)
    WHERE feed = 'labor' AND accepted
)
