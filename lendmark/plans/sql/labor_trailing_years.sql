SELECT payload_id, (place - 1)::INT AS position, series_id, try_cast(item.year AS INT) AS obs_year,
    item.period AS period, item.value AS value_text,
    CASE WHEN regexp_full_match(item.period, 'M(0[1-9]|1[0-2])') THEN 'monthly'
        WHEN item.period = 'M13' THEN 'annual' ELSE 'other' END AS kind,
    CASE WHEN kind = 'monthly'
        THEN try_cast(item.year || '-' || item.period[2:] || '-01' AS DATE) END AS obs_date
FROM (SELECT *, unnest(data) AS item, generate_subscripts(data, 1) AS place FROM raw_labor)
WHERE regexp_full_match(item.year, '\d{4}') AND obs_year BETWEEN 2007 AND 2026
