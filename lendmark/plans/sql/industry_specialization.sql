WITH cells AS (
    SELECT state, sector, sum(amount)::DECIMAL(28, 2) AS amount
    FROM current_loans JOIN state_regions USING (state)
    WHERE sector IS NOT NULL
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY state), 0) AS state_share,
    sum(amount) OVER (PARTITION BY sector) / nullif(sum(amount) OVER (), 0) AS national_share,
    state_share / nullif(national_share, 0) AS quotient
FROM cells
