SELECT pulled, entity, ord
FROM feed_manifest,
    (SELECT DISTINCT received_at::DATE AS pulled FROM json_responses WHERE feed = 'labor' AND accepted)
WHERE feed = 'labor' AND NOT EXISTS (
    SELECT 1 FROM delivered_labor_series WHERE series_id = entity AND received_at::DATE = pulled)
