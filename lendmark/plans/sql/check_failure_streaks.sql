SELECT feed, entity, count(*) AS failed_days, count(*) FILTER (missing) AS missing_days,
    last_passed, count(*) FILTER (run_date > last_passed OR last_passed IS NULL) AS streak
FROM (
    SELECT *, max(run_date) FILTER (passed) OVER (PARTITION BY entity) AS last_passed
    FROM all_verdicts
)
WHERE NOT passed
GROUP BY feed, entity, last_passed
