WITH flows AS (
    SELECT county_code, year(approval_date)::INT AS survey_year, left(naics, n) AS naics,
        count(*) AS n_loans, sum(amount) AS lent
    FROM current_loans JOIN named_counties USING (state, county), range(2, 7) lengths(n)
    WHERE naics IS NOT NULL AND year(approval_date) IN (SELECT survey_year FROM county_patterns)
    GROUP BY 1, 2, 3
)
SELECT county_code, survey_year, naics, coalesce(n_loans, 0) AS loans,
    coalesce(lent, 0)::DECIMAL(28, 2) AS amount, establishments,
    1000 * loans / nullif(establishments, 0) AS loans_per_1000,
    coalesce(establishments > 0 AND loans = 0, false) AS unserved
FROM flows
FULL JOIN (SELECT * FROM county_cells WHERE naics <> '00') USING (county_code, survey_year, naics)
