-- The usable rows of each stem's newest file, with their raw and typed columns.
SELECT * FROM typed_loan_rows WHERE recency = 1 AND usable
