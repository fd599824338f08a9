-- Every dated item of every series payload.
WITH macro_items AS (
    SELECT *, unnest(observations) AS item, generate_subscripts(observations, 1) AS place
    FROM raw_macro
), labor_items AS (
    SELECT *, unnest(data) AS item, generate_subscripts(data, 1) AS place FROM raw_labor
), items AS (
    SELECT 'macro' AS feed, series_id, pulled, payload_id, place,
        item.date AS written, item.value AS text
    FROM macro_items
    UNION ALL
    SELECT 'labor', series_id, pulled, payload_id, place,
        item.year || '-' || item.period[2:] || '-01', item.value
    FROM labor_items
    WHERE regexp_full_match(item.period, 'M(0[1-9]|1[0-2])')
)
SELECT feed, series_id, try_cast(written AS DATE) AS obs_date, pulled, payload_id, place,
    CASE WHEN regexp_full_match(text, ' *-?\d{1,12}(\.\d{1,6})? *')
        THEN try_cast(text AS DECIMAL(18, 6)) END AS value
FROM items
WHERE regexp_full_match(written, '(19|20)\d\d-\d\d-\d\d') AND obs_date IS NOT NULL
