WITH weighted AS (
    SELECT m.state, c.survey_year, c.county_code, c.establishments AS w, count(l.amount) AS n_loans,
        coalesce(sum(l.amount), 0) AS lent
    FROM county_cells c
    JOIN county_metros m USING (county_code)
    LEFT JOIN current_loans l
        ON l.state = m.state AND l.county = m.county AND year(l.approval_date) = c.survey_year
    WHERE c.naics = '00' AND c.establishments > 0
    GROUP BY ALL
), distances AS (
    SELECT state, survey_year, sum(abs(a.lent / a.w - b.lent / b.w) * a.w * b.w) AS distance
    FROM weighted a JOIN weighted b USING (state, survey_year)
    GROUP BY ALL
)
SELECT state, survey_year, count(*) AS counties, count(*) FILTER (n_loans = 0) AS without_loans,
    sum(w)::BIGINT AS establishments, sum(lent)::DECIMAL(28, 2) AS amount,
    any_value(distance) / nullif(2 * sum(w)::DOUBLE * sum(lent), 0) AS gini
FROM weighted JOIN distances USING (state, survey_year)
GROUP BY state, survey_year
