SELECT entity, ord, passed, message
FROM series_verdicts
WHERE feed = 'labor' AND run_date = DATE '2026-05-04'
