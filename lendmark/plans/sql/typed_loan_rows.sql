-- Every raw loan row with its typed columns, rejected rows included.
SELECT * EXCLUDE (program),
    source AS program,
    upper(nullif(trim(borrname, ' '), '')) AS borrower,
    upper(nullif(trim(borrstreet, ' '), '')) AS street,
    nullif(trim(borrzip, ' '), '') AS zip,
    upper(nullif(trim(borrstate, ' '), '')) AS borrower_state,
    upper(nullif(trim(projectstate, ' '), '')) AS state,
    upper(nullif(trim(projectcounty, ' '), '')) AS county,
    upper(nullif(trim(if(source = '7A', bankname, cdcname), ' '), '')) AS lender,
    upper(nullif(trim(businesstype, ' '), '')) AS business_type,
    upper(nullif(trim(loanstatus, ' '), '')) AS status,
    CASE WHEN regexp_full_match(grossapproval, ' *\d{1,12}(\.\d{1,2})? *')
        THEN try_cast(grossapproval AS DECIMAL(18, 2)) END AS amount,
    CASE WHEN regexp_full_match(approvaldate, ' *((19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(19|20)\d\d) *')
        THEN try_strptime(trim(approvaldate), ['%Y-%m-%d', '%m/%d/%Y'])::DATE END AS approval_date,
    CASE WHEN regexp_full_match(
            firstdisbursementdate, ' *((19|20)\d\d-\d\d-\d\d|\d\d?/\d\d?/(19|20)\d\d) *')
        THEN try_strptime(trim(firstdisbursementdate), ['%Y-%m-%d', '%m/%d/%Y'])::DATE
    END AS disbursement_date,
    (year(approval_date) + (month(approval_date) >= 10)::INT)::INT AS fiscal_year,
    date_trunc('month', approval_date)::DATE AS month_start,
    CASE WHEN regexp_full_match(naicscode, ' *\d{6} *') THEN trim(naicscode) END AS naics,
    left(naics, 2) AS sector,
    CASE WHEN regexp_full_match(jobssupported, ' *\d{1,6} *')
        THEN try_cast(jobssupported AS INT) END AS jobs,
    amount IS NOT NULL AND approval_date IS NOT NULL AS usable
FROM stacked_loan_rows
