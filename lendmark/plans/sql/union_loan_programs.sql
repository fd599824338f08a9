SELECT * EXCLUDE (recency) FROM stacked_loan_rows WHERE recency = 1
