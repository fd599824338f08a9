-- The staged observations that have a value.
SELECT *, date_trunc('month', obs_date)::DATE AS obs_month
FROM stage_observations
WHERE value IS NOT NULL
