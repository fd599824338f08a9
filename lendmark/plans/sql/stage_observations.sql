SELECT feed, series_id, obs_date, value, pulled
FROM series_items
QUALIFY 1 = row_number() OVER (
    PARTITION BY feed, series_id, obs_date ORDER BY pulled DESC, payload_id DESC, place DESC)
