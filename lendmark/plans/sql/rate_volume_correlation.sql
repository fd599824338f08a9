WITH volume AS (
    SELECT month_start, count(amount) AS n_loans, coalesce(sum(amount), 0) AS lent
    FROM lending_months LEFT JOIN current_loans USING (month_start)
    GROUP BY ALL
), moves AS (
    SELECT series_id, month_start,
        value::DECIMAL(19, 6) - lag(value) OVER (PARTITION BY series_id ORDER BY month_start)
            AS change
    FROM series_monthly_grid
    WHERE feed = 'macro' AND series_id IN ('FEDFUNDS', 'DGS10')
), paired AS (
    SELECT series_id, date_diff('month', m.month_start, v.month_start) AS lag_months, change,
        n_loans, lent
    FROM moves m JOIN volume v ON m.month_start <= v.month_start
    WHERE change IS NOT NULL
)
SELECT series_id, lag_months::INT AS lag_months, count(change) AS pairs,
    CASE WHEN count(DISTINCT change) > 1 AND count(DISTINCT n_loans) > 1
        THEN corr(change, n_loans) END AS count_correlation,
    CASE WHEN count(DISTINCT change) > 1 AND count(DISTINCT lent) > 1
        THEN corr(change, lent) END AS amount_correlation
FROM (FROM (VALUES ('FEDFUNDS'), ('DGS10')) rates(series_id), range(13) lags(lag_months))
LEFT JOIN paired USING (series_id, lag_months)
GROUP BY ALL
