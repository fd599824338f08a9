SELECT entity, ord, label, passed, message
FROM formation_verdicts
WHERE run_date = DATE '2026-05-04'
