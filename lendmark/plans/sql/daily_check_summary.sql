SELECT scope AS feed, count(entity) AS total, count(*) FILTER (v.passed) AS passed,
    count(*) FILTER (v.missing) AS missing,
    first(entity ORDER BY ord, entity) FILTER (NOT v.passed) AS first_failed,
    (first_failed IS NOT NULL)::INT AS exit_code
FROM (SELECT unnest(['macro', 'labor', 'formation', 'loans', 'all']) AS scope)
LEFT JOIN (
    SELECT *, unnest([feed, 'all']) AS scope FROM all_verdicts WHERE run_date = DATE '2026-05-04'
) v USING (scope)
GROUP BY scope
