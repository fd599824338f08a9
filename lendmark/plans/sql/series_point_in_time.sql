WITH known AS (
    SELECT * FROM series_items
    JOIN (VALUES (DATE '2025-12-31'), (DATE '2026-03-31')) days(known_on) ON pulled <= known_on
    QUALIFY 1 = row_number() OVER (
        PARTITION BY known_on, feed, series_id, obs_date
        ORDER BY pulled DESC, payload_id DESC, place DESC)
)
SELECT known_on, feed, series_id, obs_date, k.value, k.pulled, c.value AS current_value,
    k.value IS DISTINCT FROM c.value AS revised
FROM known k JOIN stage_observations c USING (feed, series_id, obs_date)
