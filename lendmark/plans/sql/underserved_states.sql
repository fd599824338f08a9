WITH forming AS (
    SELECT state, year(end_date)::INT AS y, avg(applications) AS mean FROM state_weeks GROUP BY ALL
), lending AS (
    SELECT borrower_state, year(approval_date) AS y, sum(amount) AS lent
    FROM current_loans
    GROUP BY ALL
)
SELECT f.state, f.y AS calendar_year, coalesce(l.lent, 0)::DECIMAL(28, 2) AS amount,
    f.mean / nullif(fp.mean, 0) - 1 AS formation_growth,
    amount / nullif(lp.lent, 0) - 1 AS lending_growth,
    formation_growth - lending_growth AS score, score > 0 AS underserved
FROM forming f
LEFT JOIN forming fp ON fp.state = f.state AND fp.y = f.y - 1
LEFT JOIN lending l ON l.borrower_state = f.state AND l.y = f.y
LEFT JOIN lending lp ON lp.borrower_state = f.state AND lp.y = f.y - 1
WHERE f.y <= (SELECT max(y) FROM lending)
