-- The well-formed county cells; establishments is null where it is withheld.
SELECT DISTINCT county_code, survey_year, naics,
    CASE WHEN suppressed IS NULL THEN establishments END AS establishments
FROM county_patterns
WHERE regexp_full_match(naics, '\d{2,6}')
