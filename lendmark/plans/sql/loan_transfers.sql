SELECT as_of, previous_lender, lender, count(*) AS loans, sum(amount)::DECIMAL(28, 2) AS amount
FROM loan_versions
WHERE lender <> previous_lender
GROUP BY ALL
