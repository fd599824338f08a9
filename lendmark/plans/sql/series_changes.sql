SELECT feed, series_id, obs_date, value, lag(obs_date) OVER history AS previous_date,
    (value::DECIMAL(19, 6) - lag(value) OVER history)::DECIMAL(19, 6) AS change,
    change / nullif(abs(lag(value) OVER history), 0) AS relative_change
FROM series_numbers
WINDOW history AS (PARTITION BY feed, series_id ORDER BY obs_date)
