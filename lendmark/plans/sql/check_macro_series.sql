SELECT entity, ord, passed, message
FROM series_verdicts
WHERE feed = 'macro' AND run_date = DATE '2026-05-04'
