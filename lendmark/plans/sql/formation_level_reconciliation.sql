SELECT week_year, week_no,
    (sum(applications) FILTER (geo_level = 'us'))::BIGINT AS "national",
    (sum(applications) FILTER (geo_level = 'region'))::BIGINT AS region_sum,
    (sum(applications) FILTER (geo_level = 'state'))::BIGINT AS state_sum,
    count(applications) FILTER (geo_level = 'region') AS n_regions,
    count(applications) FILTER (geo_level = 'state') AS n_states,
    "national" - region_sum AS region_difference, "national" - state_sum AS state_difference,
    "national" IS NOT NULL AND n_regions = 4 AND n_states = 51 AS complete,
    coalesce(region_difference = 0 AND state_difference = 0, false) AS consistent
FROM stage_formation
WHERE geo_level IN ('us', 'region', 'state')
GROUP BY week_year, week_no
