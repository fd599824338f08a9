WITH prices AS (
    FROM series_numbers WHERE feed = 'macro' AND series_id = 'CPIAUCSL' AND value > 0
), years AS (
    SELECT state, fiscal_year, sum(amount)::DECIMAL(28, 2) AS amount,
        sum(amount::DOUBLE * (SELECT arg_max(value, obs_date) FROM prices) / p.value) AS real_amount,
        count(*) - count(p.value) AS unpriced
    FROM current_loans l ASOF LEFT JOIN prices p ON l.approval_date >= p.obs_date
    GROUP BY state, fiscal_year
)
SELECT y.*, y.real_amount / nullif(p.real_amount, 0) - 1 AS real_growth
FROM years y
LEFT JOIN years p ON p.state IS NOT DISTINCT FROM y.state AND p.fiscal_year = y.fiscal_year - 1
