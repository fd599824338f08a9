-- The verdicts on the macro and labor entries.
WITH written AS (
    SELECT *, if(
        feed = 'macro',
        [json_extract_string(item, 'date') FOR item IN items],
        [
            format('{:04d}-{:02d}-01',
                try_cast(regexp_extract(item ->> 'year', '^\s*\+?0*([1-9]\d*)\s*$', 1) AS INT),
                try_cast(regexp_extract(item ->> 'period', '^M\s*\+?(\d+)\s*$', 1) AS INT))
            FOR item IN items
            IF coalesce(json_extract_string(item, 'period'), 'M') LIKE 'M%'
                AND json_extract_string(item, 'period') IS DISTINCT FROM 'M13'
        ]) AS texts
    FROM expected_files LEFT JOIN series_snapshots USING (object_key)
    WHERE feed IN ('macro', 'labor')
), dated AS (
    SELECT *,
        [
            if(text SIMILAR TO '\d{4}-\d\d-\d\d', try_cast(text AS DATE), NULL)
            FOR text IN if(feed = 'macro', [list_max(texts)], texts)
        ] AS days,
        list_max(days) AS latest, run_date - latest AS age
    FROM written
), judged AS (
    SELECT *, CASE
        WHEN found IS NULL THEN 'file missing for today''s run'
        WHEN kind IS NULL THEN 'file is not valid JSON'
        WHEN kind <> 'OBJECT' THEN 'malformed payload'
        WHEN is_empty AND feed = 'macro' THEN 'no observations in payload'
        WHEN series_id IS DISTINCT FROM entity
            THEN format('series_id mismatch (got {})', coalesce(series_id, 'None'))
        WHEN is_empty THEN 'no observations in payload'
        WHEN len(items) = 0 OR list_count(texts) < len(texts) OR list_count(days) < len(days)
            OR feed = 'labor' AND NOT list_bool_and([json_exists(item, 'year') FOR item IN items])
            THEN 'malformed payload'
        WHEN latest IS NULL THEN 'no monthly observations found'
        WHEN age > max_age_days
            THEN format('stale — latest obs {} ({}d old, max {}d)', latest, age, max_age_days)
    END AS failure
    FROM dated
)
SELECT run_date, feed, entity, ord, found IS NULL AS missing, failure IS NULL AS passed,
    coalesce(failure, format('{} obs, latest {} ({}d old)', len(items), latest, age)) AS message
FROM judged
