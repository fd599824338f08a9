SELECT market_type, market,
    (row_number() OVER (one_market ORDER BY sum(amount) DESC, lender))::INT AS lender_rank,
    lender, count(*) AS loans, sum(amount)::DECIMAL(28, 2) AS amount,
    sum(amount) / nullif(sum(sum(amount)) OVER one_market, 0) AS share
FROM market_loans
GROUP BY market_type, market, lender
WINDOW one_market AS (PARTITION BY market_type, market)
QUALIFY lender_rank <= 5
