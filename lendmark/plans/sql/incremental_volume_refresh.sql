SELECT program, stem, month_start, count(*) AS loans, sum(amount)::DECIMAL(28, 2) AS amount,
    pulled > DATE '2026-02-03' AS rewritten
FROM current_loans
GROUP BY ALL
