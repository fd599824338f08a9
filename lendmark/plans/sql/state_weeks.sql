-- The states' weeks that have a count and a date.
SELECT geo AS state, end_date, applications
FROM stage_formation
WHERE geo_level = 'state' AND applications IS NOT NULL AND end_date IS NOT NULL
