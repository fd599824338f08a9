WITH per_pull AS (
    SELECT * FROM series_items
    QUALIFY 1 = row_number() OVER (
        PARTITION BY feed, series_id, obs_date, pulled ORDER BY payload_id DESC, place DESC)
)
SELECT feed, series_id, obs_date, pulled, lag(pulled) OVER pulls AS previous_pulled,
    lag(value) OVER pulls AS old_value, value AS new_value,
    (value::DECIMAL(19, 6) - old_value)::DECIMAL(19, 6) AS revision
FROM per_pull
WINDOW pulls AS (PARTITION BY feed, series_id, obs_date ORDER BY pulled)
QUALIFY previous_pulled IS NOT NULL AND old_value IS DISTINCT FROM new_value
