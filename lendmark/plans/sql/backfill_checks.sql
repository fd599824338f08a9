SELECT run_date, entity, feed, passed, missing FROM all_verdicts
