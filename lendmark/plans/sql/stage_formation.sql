WITH newest AS (
    SELECT * FROM raw_formation
    WHERE geo_level IS NOT NULL AND geo IS NOT NULL AND week_year IS NOT NULL AND week_no IS NOT NULL
    QUALIFY pulled = max(pulled) OVER (PARTITION BY geo_level, geo, week_year, week_no)
)
SELECT geo_level, geo, week_year, week_no,
    max(try_cast(applications AS BIGINT))
        FILTER (regexp_full_match(applications, ' *\d{1,12} *')) AS applications,
    start_date, end_date, pulled
FROM newest LEFT JOIN formation_weeks USING (week_year, week_no)
GROUP BY ALL
