-- Every month from the first approval to the last.
SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
    AS month_start
FROM current_loans
