-- Each loan with a lender, once for its metro and once for its sector.
SELECT * FROM (
    SELECT unnest(['metro', 'sector']) AS market_type, unnest([metro, sector]) AS market,
        approval_date, fiscal_year, lender, amount
    FROM current_loans LEFT JOIN named_counties USING (state, county)
)
WHERE lender IS NOT NULL AND market IS NOT NULL
