SELECT program, row_id, state, county, amount, county_code, metro, region,
    CASE WHEN metro IS NOT NULL THEN 'metro' WHEN county_code IS NOT NULL THEN 'rural'
        WHEN region IS NOT NULL THEN 'state_only' ELSE 'unplaced' END AS placement
FROM current_loans
LEFT JOIN named_counties USING (state, county)
LEFT JOIN state_regions USING (state)
