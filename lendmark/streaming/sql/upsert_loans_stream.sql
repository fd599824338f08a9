SELECT program, borrower, zip, approval_date, row_id, as_of, pulled, amount, lender, status
FROM typed_loan_rows
WHERE usable
QUALIFY 1 = row_number() OVER (
    PARTITION BY program, borrower, zip, approval_date ORDER BY as_of DESC, pulled DESC, row_id DESC)
