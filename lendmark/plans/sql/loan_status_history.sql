WITH numbered AS (
    SELECT *,
        row_number() OVER (PARTITION BY program, borrower, zip, approval_date ORDER BY as_of)
        - row_number() OVER (
            PARTITION BY program, borrower, zip, approval_date, status, amount, lender
            ORDER BY as_of) AS run
    FROM loan_versions
)
SELECT program, borrower, zip, approval_date, min(as_of) AS valid_from,
    lead(min(as_of)) OVER (
        PARTITION BY program, borrower, zip, approval_date ORDER BY min(as_of)) AS valid_to,
    max(as_of) AS last_seen, status, amount, lender
FROM numbered
GROUP BY program, borrower, zip, approval_date, status, amount, lender, run
