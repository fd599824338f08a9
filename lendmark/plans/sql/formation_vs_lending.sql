WITH forming AS (
    SELECT state, date_trunc('month', end_date)::DATE AS month_start, count(*) AS n_weeks,
        sum(applications) AS filed
    FROM state_weeks
    GROUP BY ALL
), lending AS (
    SELECT borrower_state AS state, month_start, count(*) AS n_loans, sum(amount) AS lent
    FROM current_loans
    WHERE borrower_state IS NOT NULL
    GROUP BY 1, 2
)
SELECT state, month_start, coalesce(n_weeks, 0) AS weeks, coalesce(filed, 0)::BIGINT AS applications,
    coalesce(n_loans, 0) AS loans, coalesce(lent, 0)::DECIMAL(28, 2) AS amount,
    1000 * loans / nullif(applications, 0) AS loans_per_1000,
    amount / nullif(applications, 0) AS amount_per_application
FROM forming FULL JOIN lending USING (state, month_start)
