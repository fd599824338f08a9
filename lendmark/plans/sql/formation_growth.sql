WITH quarters AS (
    SELECT state, date_trunc('quarter', end_date)::DATE AS quarter_start, count(*) AS weeks,
        avg(applications) AS weekly_mean
    FROM state_weeks
    GROUP BY ALL
), grown AS (
    SELECT q.*, q.weekly_mean - y.weekly_mean AS change, change / nullif(y.weekly_mean, 0) AS growth
    FROM quarters q
    LEFT JOIN quarters y ON y.state = q.state AND y.quarter_start = q.quarter_start - INTERVAL 1 YEAR
)
SELECT q.*, q.growth - p.growth AS acceleration
FROM grown q
LEFT JOIN grown p ON p.state = q.state AND p.quarter_start = q.quarter_start - INTERVAL 3 MONTH
