SELECT program, row_id, stem, borrower, street, zip, borrower_state, state, county, lender,
    business_type, status, amount, approval_date, disbursement_date, fiscal_year, naics, sector, jobs
FROM current_loans
