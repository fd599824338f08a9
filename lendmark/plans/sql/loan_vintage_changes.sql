WITH versions AS (
    SELECT {program: program, stem: stem, borrower: borrower, zip: zip,
        approval_date: approval_date} AS loan, recency, amount, status, lender
    FROM typed_loan_rows
    WHERE usable
    QUALIFY row_number() OVER (PARTITION BY loan, recency ORDER BY row_id DESC) = 1
)
SELECT unnest(coalesce(n.loan, o.loan)),
    CASE WHEN o.recency IS NULL THEN 'added' WHEN n.recency IS NULL THEN 'removed'
        ELSE 'changed' END AS change,
    o.amount AS old_amount, n.amount AS new_amount, o.status AS old_status, n.status AS new_status,
    o.lender AS old_lender, n.lender AS new_lender
FROM (SELECT * FROM versions WHERE recency = 1) n
FULL JOIN (SELECT * FROM versions WHERE recency = 2) o ON n.loan IS NOT DISTINCT FROM o.loan
WHERE o.amount IS DISTINCT FROM n.amount OR o.status IS DISTINCT FROM n.status
    OR o.lender IS DISTINCT FROM n.lender
