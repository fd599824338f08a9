SELECT region, sector, count(*) AS loans, sum(amount)::DECIMAL(28, 2) AS amount,
    coalesce(sum(jobs), 0)::BIGINT AS jobs, sum(amount) / count(*) AS mean_amount,
    sum(amount) / nullif(sum(sum(amount)) OVER (PARTITION BY region), 0) AS region_share
FROM current_loans LEFT JOIN state_regions USING (state)
GROUP BY region, sector
