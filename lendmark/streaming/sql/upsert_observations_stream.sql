SELECT * FROM stage_observations
JOIN (SELECT feed, series_id, obs_date, min(pulled) AS first_pulled FROM series_items GROUP BY ALL)
USING (feed, series_id, obs_date)
