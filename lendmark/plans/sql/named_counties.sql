-- One county per state and name; a name that is listed twice counts by its least code.
SELECT * FROM county_metros
QUALIFY county_code = min(county_code) OVER (PARTITION BY state, county)
