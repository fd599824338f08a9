WITH phased AS (
    SELECT month_start, value, lag(value, 6) OVER (ORDER BY month_start) AS earlier,
        CASE WHEN value > earlier + 0.25 THEN 'rising' WHEN value < earlier - 0.25 THEN 'falling'
            ELSE 'flat' END AS phase
    FROM series_monthly_grid
    WHERE feed = 'macro' AND series_id = 'FEDFUNDS'
    QUALIFY earlier IS NOT NULL
), numbered AS (
    SELECT *, row_number() OVER (ORDER BY month_start)
        - row_number() OVER (PARTITION BY phase ORDER BY month_start) AS run
    FROM phased
)
SELECT min(month_start) AS start_month, max(month_start) AS end_month, phase,
    count(DISTINCT month_start) AS months, arg_min(value, month_start) AS start_rate,
    arg_max(value, month_start) AS end_rate, count(amount) AS loans,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount
FROM numbered LEFT JOIN current_loans USING (month_start)
GROUP BY phase, run
