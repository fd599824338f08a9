SELECT entity, check_name, passed, message,
    bool_and(passed) OVER (PARTITION BY entity) AS file_passed
FROM loan_checks
WHERE run_date = DATE '2026-05-04'
