WITH periods AS (
    SELECT grain, program, month_start,
        CASE grain WHEN 'month' THEN month_start
            WHEN 'quarter' THEN date_trunc('quarter', month_start)::DATE
            ELSE make_date(year(month_start) - (month(month_start) < 10)::INT, 10, 1)
        END AS period_start
    FROM lending_months, (VALUES ('7A'), ('504')) programs(program),
        (VALUES ('month'), ('quarter'), ('fiscal_year')) grains(grain)
)
SELECT grain, program, period_start, count(amount) AS loans,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS amount, avg(amount)::DOUBLE AS mean_amount
FROM periods LEFT JOIN current_loans USING (program, month_start)
GROUP BY ALL
