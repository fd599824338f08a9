WITH months AS (
    SELECT feed, series_id,
        unnest(generate_series(min(obs_month), max(obs_month), INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM series_numbers
    GROUP BY feed, series_id
), counts AS (
    SELECT feed, series_id, obs_month AS month_start, count(*) AS n FROM series_numbers GROUP BY ALL
)
SELECT m.feed, m.series_id, m.month_start, v.value, v.obs_date AS source_date,
    coalesce(n, 0) AS n_obs, n IS NULL AS filled
FROM (SELECT * FROM months LEFT JOIN counts USING (feed, series_id, month_start)) m
ASOF JOIN series_numbers v
    ON v.feed = m.feed AND v.series_id = m.series_id AND last_day(m.month_start) >= v.obs_date
