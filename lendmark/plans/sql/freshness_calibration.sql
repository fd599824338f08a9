WITH ages AS (
    SELECT feed, series_id AS entity, (pulled - max(obs_date))::INT AS age
    FROM series_items
    GROUP BY feed, series_id, payload_id, pulled
)
SELECT entity, feed, max_age_days, count(age) AS pulls, min(age) AS least_age,
    median(age)::DOUBLE AS median_age, max(age) AS greatest_age,
    count(*) FILTER (age > max_age_days) AS breaches
FROM feed_manifest LEFT JOIN ages USING (feed, entity)
WHERE feed IN ('macro', 'labor')
GROUP BY entity, feed, max_age_days
