SELECT program, fiscal_year, sector, count(*) AS loans,
    count(*) FILTER (status IN ('PAID', 'CHARGED_OFF')) AS resolved,
    count(*) FILTER (status = 'CHARGED_OFF') AS charged_off,
    charged_off / nullif(resolved, 0) AS chargeoff_rate,
    coalesce(sum(amount) FILTER (status = 'CHARGED_OFF'), 0)::DECIMAL(28, 2) AS charged_off_amount,
    (median(disbursement_date - approval_date) FILTER (disbursement_date >= approval_date))::DOUBLE
        AS median_days
FROM current_loans
GROUP BY program, fiscal_year, sector
