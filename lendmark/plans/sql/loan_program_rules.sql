SELECT * FROM (
    SELECT program, row_id, unnest([
        CASE WHEN disbursement_date < approval_date THEN 'disbursed_before_approval' END,
        CASE WHEN trim(terminmonths, ' ') <> '' AND NOT (
            regexp_full_match(terminmonths, ' *\d{1,3} *')
            AND try_cast(terminmonths AS INT) BETWEEN 1 AND 360) THEN 'term_invalid' END,
        CASE WHEN regexp_full_match(guaranteedapproval, ' *\d{1,12}(\.\d{1,2})? *')
            AND try_cast(guaranteedapproval AS DECIMAL(18, 2)) > amount
            THEN 'guarantee_above_amount' END,
        CASE WHEN trim(revolverstatus, ' ') NOT IN ('', '0', '1') THEN 'revolver_invalid' END,
        CASE WHEN regexp_full_match(thirdpartydollars, ' *\d{1,12}(\.\d{1,2})? *')
            AND try_cast(thirdpartydollars AS DECIMAL(18, 2)) > 0
            AND coalesce(trim(thirdpartylender, ' '), '') = '' THEN 'third_party_missing' END
    ]) AS rule, stem
    FROM current_loans
)
WHERE rule IS NOT NULL
