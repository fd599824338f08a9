WITH years AS (
    SELECT *, year(approval_date) = 2025 AS recent
    FROM market_loans
    WHERE year(approval_date) IN (2024, 2025)
)
SELECT market_type, market,
    count(*) FILTER (recent) AS loans,
    coalesce(sum(y.amount) FILTER (recent), 0)::DECIMAL(28, 2) AS amount,
    count(*) FILTER (NOT recent) AS previous_loans,
    coalesce(sum(y.amount) FILTER (NOT recent), 0)::DECIMAL(28, 2) AS previous_amount,
    coalesce(sum(y.amount) FILTER (recent), 0) / nullif(previous_amount, 0) - 1 AS growth,
    count(DISTINCT lender) FILTER (recent) AS lenders,
    count(DISTINCT lender) - count(DISTINCT lender) FILTER (NOT recent) AS lenders_entered,
    count(DISTINCT lender) - count(DISTINCT lender) FILTER (recent) AS lenders_left
FROM years y
GROUP BY market_type, market
