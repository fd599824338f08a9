WITH funds AS (
    SELECT obs_date, value::DECIMAL(19, 6) AS value
    FROM series_numbers WHERE feed = 'macro' AND series_id = 'FEDFUNDS'
), lender_days AS (
    SELECT lender, approval_date, sum(amount) AS lent FROM current_loans GROUP BY ALL
)
SELECT l.program, l.row_id, f.value::DECIMAL(18, 6) AS funds_rate,
    (f.value - f3.value)::DECIMAL(19, 6) AS rate_change_3m,
    (f.value - f6.value)::DECIMAL(19, 6) AS rate_change_6m,
    (f.value - f12.value)::DECIMAL(19, 6) AS rate_change_12m,
    CASE WHEN l.lender IS NOT NULL THEN (
        SELECT coalesce(sum(lent), 0)::DECIMAL(28, 2) FROM lender_days d
        WHERE d.lender = l.lender AND l.approval_date - d.approval_date BETWEEN 1 AND 365
    ) END AS lender_volume_12m,
    (SELECT avg(applications) FILTER (l.approval_date - end_date <= 364)
            / nullif(avg(applications) FILTER (l.approval_date - end_date >= 365), 0) - 1
        FROM state_weeks w
        WHERE w.state = l.borrower_state AND l.approval_date - end_date BETWEEN 1 AND 728
    ) AS formation_growth
FROM current_loans l
ASOF LEFT JOIN funds f ON l.approval_date >= f.obs_date
ASOF LEFT JOIN funds f3 ON l.approval_date - 91 >= f3.obs_date
ASOF LEFT JOIN funds f6 ON l.approval_date - 182 >= f6.obs_date
ASOF LEFT JOIN funds f12 ON l.approval_date - 365 >= f12.obs_date
