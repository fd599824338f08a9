SELECT program, row_id, stem,
    CASE WHEN coalesce(trim(grossapproval, ' '), '') = '' THEN 'amount_missing'
        WHEN amount IS NULL THEN 'amount_invalid'
        WHEN coalesce(trim(approvaldate, ' '), '') = '' THEN 'date_missing'
        ELSE 'date_invalid' END AS reason,
    grossapproval, approvaldate
FROM typed_loan_rows
WHERE recency = 1 AND NOT usable
