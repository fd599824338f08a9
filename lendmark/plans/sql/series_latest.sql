SELECT feed, series_id, count(*) AS n_obs, count(value) AS n_values, min(obs_date) AS first_date,
    max(obs_date) AS last_date, max(obs_date) FILTER (value IS NOT NULL) AS value_date,
    arg_max(value, obs_date) FILTER (value IS NOT NULL) AS latest_value
FROM stage_observations
GROUP BY ALL
