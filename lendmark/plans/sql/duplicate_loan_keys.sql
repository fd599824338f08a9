SELECT program, borrower, zip, approval_date, count(*) AS loans, count(DISTINCT amount) AS amounts,
    min(row_id) AS first_row_id,
    (sum(amount) - arg_min(amount, row_id))::DECIMAL(28, 2) AS excess_amount
FROM current_loans
WHERE borrower IS NOT NULL AND zip IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
