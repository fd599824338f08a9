WITH terms AS (
    SELECT fiscal_year, approval_date, amount,
        CASE WHEN amount <= 50000 THEN 'micro' WHEN amount <= 350000 THEN 'small'
            WHEN amount <= 1000000 THEN 'medium' ELSE 'large' END AS size_class,
        CASE WHEN regexp_full_match(initialinterestrate, ' *\d{1,12}(\.\d{1,6})? *')
            THEN try_cast(initialinterestrate AS DECIMAL(18, 6)) END AS rate,
        CASE WHEN regexp_full_match(guaranteedapproval, ' *\d{1,12}(\.\d{1,2})? *')
            THEN try_cast(guaranteedapproval AS DECIMAL(18, 2)) END AS guaranteed
    FROM current_loans
)
SELECT fiscal_year, size_class, count(*) AS loans, sum(t.amount)::DECIMAL(28, 2) AS amount,
    avg(rate) AS mean_rate, avg(rate - f.value) AS mean_spread,
    sum(guaranteed) / nullif(sum(t.amount) FILTER (guaranteed IS NOT NULL), 0) AS guaranteed_share
FROM terms t
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'FEDFUNDS') f
    ON t.approval_date >= f.obs_date
WHERE rate > 0
GROUP BY fiscal_year, size_class
