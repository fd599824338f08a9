WITH quarters AS (
    SELECT DISTINCT date_trunc('quarter', month_start)::DATE AS quarter_start,
        (quarter_start + INTERVAL 3 MONTH)::DATE - 1 AS quarter_end
    FROM lending_months
), grid AS (
    SELECT s.state, quarter_start, quarter_end, region, count(amount) AS loans,
        coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, count(DISTINCT lender) AS lenders
    FROM (FROM state_regions, quarters) s
    LEFT JOIN current_loans l
        ON l.borrower_state = s.state AND date_trunc('quarter', l.approval_date) = quarter_start
    GROUP BY ALL
)
SELECT g.* EXCLUDE (quarter_end),
    (SELECT sum(applications)::BIGINT FROM state_weeks w
        WHERE w.state = g.state AND date_trunc('quarter', w.end_date) = g.quarter_start
    ) AS applications,
    f.value AS funds_rate, u.value AS unemployment, r.value AS recession_probability
FROM grid g
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'FEDFUNDS') f
    ON g.quarter_end >= f.obs_date
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'UNRATE') u
    ON g.quarter_end >= u.obs_date
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'RECPROUSM156N') r
    ON g.quarter_end >= r.obs_date
