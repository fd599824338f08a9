SELECT program, as_of, previous_status, status, count(*) AS loans,
    sum(amount)::DECIMAL(28, 2) AS amount,
    count(*) / sum(count(*)) OVER (PARTITION BY program, as_of, previous_status) AS roll_rate
FROM loan_versions
WHERE previous_as_of IS NOT NULL
GROUP BY program, as_of, previous_status, status
