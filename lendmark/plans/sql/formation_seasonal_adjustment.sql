WITH counted AS (
    SELECT * FROM stage_formation WHERE applications IS NOT NULL AND end_date IS NOT NULL
), trended AS (
    SELECT w.geo_level, w.geo, w.week_year, w.week_no, w.applications,
        CASE WHEN count(*) >= 48 THEN avg(n.applications) END AS trend
    FROM counted w
    JOIN counted n
        ON n.geo_level = w.geo_level AND n.geo = w.geo AND abs(n.end_date - w.end_date) <= 182
    GROUP BY ALL
)
SELECT *,
    avg(applications / nullif(trend, 0)) OVER (PARTITION BY geo_level, geo, week_no)
        AS seasonal_factor,
    applications / nullif(seasonal_factor, 0) AS adjusted
FROM trended
