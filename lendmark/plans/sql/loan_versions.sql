-- One version of each loan per vintage, with what the version before it said.
WITH last_pulls AS (
    SELECT * FROM typed_loan_rows
    QUALIFY pulled = max(pulled) OVER (PARTITION BY program, stem, as_of)
), versions AS (
    SELECT * FROM last_pulls WHERE usable
    QUALIFY row_id = max(row_id) OVER (PARTITION BY program, borrower, zip, approval_date, as_of)
)
SELECT *, lag(as_of) OVER loan AS previous_as_of, lag(status) OVER loan AS previous_status,
    lag(lender) OVER loan AS previous_lender
FROM versions
WINDOW loan AS (PARTITION BY program, borrower, zip, approval_date ORDER BY as_of)
