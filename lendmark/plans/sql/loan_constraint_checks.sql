WITH flagged AS (
    SELECT program,
        borrower IS NULL AS borrower_not_null,
        lender IS NULL AS lender_not_null,
        naics IS NULL AS naics_not_null,
        state IS NULL AS state_not_null,
        status NOT IN ('COMMITTED', 'CANCELLED', 'ACTIVE', 'PAID', 'CHARGED_OFF') AS status_accepted,
        business_type NOT IN ('CORPORATION', 'INDIVIDUAL', 'PARTNERSHIP') AS business_type_accepted,
        amount NOT BETWEEN 1 AND 10000000 AS amount_range,
        jobs > 10000 AS jobs_range,
        state IS NOT NULL AND state NOT IN (SELECT state FROM state_regions) AS state_known,
        state IS NOT NULL AND county IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM county_metros c WHERE c.state = l.state AND c.county = l.county
        ) AS county_known,
        borrower IS NOT NULL AND zip IS NOT NULL
            AND count(*) OVER (PARTITION BY program, borrower, zip, approval_date) > 1 AS key_unique
    FROM current_loans l
), counted AS (
    SELECT p.program, count(f.program) AS checked,
        coalesce(count_if(COLUMNS('_')), 0)::BIGINT
    FROM (VALUES ('7A'), ('504')) p(program) LEFT JOIN flagged f ON f.program = p.program
    GROUP BY p.program
)
SELECT program, rule, checked, violations, violations = 0 AS passed
FROM counted UNPIVOT (violations FOR rule IN (COLUMNS('_')))
