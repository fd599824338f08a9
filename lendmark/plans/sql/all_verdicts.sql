-- Whether each entry of the four feeds passed on each day.
SELECT run_date, feed, entity, ord, missing, passed FROM series_verdicts
UNION ALL
SELECT run_date, feed, entity, ord, missing, passed FROM formation_verdicts
UNION ALL
SELECT run_date, feed, entity, ord, missing, bool_and(passed) FROM loan_checks GROUP BY ALL
