SELECT l.program, l.row_id, l.approval_date, l.amount, f.value AS funds_rate,
    t.value AS treasury_10y, t.obs_date AS treasury_date, u.value AS unemployment,
    r.value AS recession_probability
FROM current_loans l
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'FEDFUNDS') f
    ON l.approval_date >= f.obs_date
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'DGS10') t
    ON l.approval_date >= t.obs_date
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'labor' AND series_id = 'LNS14000000') u
    ON l.approval_date >= u.obs_date
ASOF LEFT JOIN (FROM series_numbers WHERE feed = 'macro' AND series_id = 'RECPROUSM156N') r
    ON l.approval_date >= r.obs_date
