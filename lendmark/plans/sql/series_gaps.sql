WITH steps AS (
    SELECT feed, series_id, obs_month AS month_before,
        lead(obs_month) OVER (PARTITION BY feed, series_id ORDER BY obs_month) AS month_after,
        date_diff('month', month_before, month_after) AS distance
    FROM (SELECT DISTINCT feed, series_id, obs_month FROM series_numbers)
)
SELECT feed, series_id, month_before, month_after,
    (min(distance) OVER (PARTITION BY feed, series_id))::INT AS step_months,
    (ceil(distance / step_months) - 1)::INT AS missing_periods
FROM steps
QUALIFY distance > step_months
