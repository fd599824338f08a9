-- The rows of all loaded loan files; recency is 1 for each stem's newest file.
SELECT *, dense_rank() OVER (PARTITION BY source, stem ORDER BY as_of DESC, pulled DESC) AS recency
FROM (
    SELECT '7A' AS source, * FROM raw_loans_7a
    UNION ALL BY NAME
    SELECT '504' AS source, * FROM raw_loans_504
)
