WITH years AS (
    SELECT market_type, market, fiscal_year, lender, count(*) AS loans,
        sum(amount)::DECIMAL(28, 2) AS amount,
        sum(amount) / nullif(sum(sum(amount)) OVER market_year, 0) AS share,
        rank() OVER (market_year ORDER BY sum(amount) DESC) AS lender_rank
    FROM market_loans
    GROUP BY market_type, market, fiscal_year, lender
    WINDOW market_year AS (PARTITION BY market_type, market, fiscal_year)
)
SELECT y.*, p.share AS previous_share, p.lender_rank AS previous_rank
FROM years y
LEFT JOIN years p ON p.market_type = y.market_type AND p.market = y.market AND p.lender = y.lender
    AND p.fiscal_year = y.fiscal_year - 1
