WITH counted AS (
    SELECT left(naics, n) AS code, n::INT AS code_length,
        if(n = 2, 'ALL', left(naics, n - 1)) AS parent, amount, jobs
    FROM current_loans, range(2, 7) lengths(n) WHERE naics IS NOT NULL
    UNION ALL
    SELECT 'UNKNOWN', 2, 'ALL', amount, jobs FROM current_loans WHERE naics IS NULL
    UNION ALL
    SELECT 'ALL', 0, NULL, amount, jobs FROM current_loans
    UNION ALL
    SELECT 'ALL', 0, NULL, NULL, NULL
)
SELECT code, code_length, parent, count(amount) AS loans,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, coalesce(sum(jobs), 0)::BIGINT AS jobs
FROM counted
GROUP BY ALL
