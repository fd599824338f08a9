WITH shares AS (
    SELECT metro, sector, sum(amount) AS lent,
        sum(amount) / nullif(sum(sum(amount)) OVER one_market, 0) AS share,
        row_number() OVER (one_market ORDER BY sum(amount) DESC) AS place
    FROM current_loans JOIN named_counties USING (state, county)
    WHERE metro IS NOT NULL AND sector IS NOT NULL AND lender IS NOT NULL
    GROUP BY metro, sector, lender
    WINDOW one_market AS (PARTITION BY metro, sector)
)
SELECT metro, sector, count(*) AS lenders, sum(lent)::DECIMAL(28, 2) AS amount,
    sum(share * share) AS hhi, sum(share) FILTER (place <= 4) AS top4_share
FROM shares
GROUP BY ALL
