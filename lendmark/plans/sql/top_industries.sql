WITH wordings AS (
    SELECT naics, trim(naicsdescription, ' ') AS description
    FROM current_loans
    WHERE description <> ''
    GROUP BY naics, description
    QUALIFY row_number() OVER (PARTITION BY naics ORDER BY count(*) DESC, description) = 1
)
SELECT (row_number() OVER (ORDER BY sum(amount) DESC, naics))::INT AS industry_rank, naics,
    description, count(*) AS loans, sum(amount)::DECIMAL(28, 2) AS amount,
    sum(amount) / nullif(sum(sum(amount)) OVER (), 0) AS share
FROM current_loans LEFT JOIN wordings USING (naics)
WHERE naics IS NOT NULL
GROUP BY naics, description
QUALIFY industry_rank <= 25
