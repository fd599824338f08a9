WITH funds AS (
    FROM series_numbers WHERE feed = 'macro' AND series_id = 'FEDFUNDS'
), labeled AS (
    SELECT l.amount, l.month_start,
        CASE WHEN f.value IS NULL OR e.value IS NULL THEN 'unknown'
            WHEN f.value > e.value + 0.25 THEN 'rising'
            WHEN f.value < e.value - 0.25 THEN 'falling' ELSE 'flat' END AS phase,
        CASE WHEN u.value IS NULL THEN 'unknown' WHEN u.value >= 6 THEN 'slack' ELSE 'tight' END
            AS labor,
        CASE WHEN r.value IS NULL THEN 'unknown' WHEN r.value >= 50 THEN 'yes' ELSE 'no' END
            AS downturn
    FROM current_loans l
    ASOF LEFT JOIN funds f ON l.approval_date >= f.obs_date
    ASOF LEFT JOIN funds e ON l.approval_date - 182 >= e.obs_date
    ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'UNRATE') u
        ON l.approval_date >= u.obs_date
    ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'RECPROUSM156N') r
        ON l.approval_date >= r.obs_date
)
SELECT coalesce(phase, 'all') AS rate_phase, coalesce(labor, 'all') AS labor_regime,
    coalesce(downturn, 'all') AS recession, count(*) AS loans,
    sum(amount)::DECIMAL(28, 2) AS amount, avg(amount)::DOUBLE AS mean_amount,
    count(DISTINCT month_start) AS months
FROM labeled
GROUP BY CUBE (phase, labor, downturn)
HAVING count(*) > 0
