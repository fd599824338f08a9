SELECT program, row_id, stem, fiscal_year,
    CASE WHEN fiscal_year < 1991 THEN NULL
        WHEN program = '504' AND fiscal_year < 2010 THEN 'foia_504_fy1991_fy2009'
        WHEN program = '504' THEN 'foia_504_fy2010_present'
        WHEN fiscal_year < 2000 THEN 'foia_7a_fy1991_fy1999'
        WHEN fiscal_year < 2010 THEN 'foia_7a_fy2000_fy2009'
        WHEN fiscal_year < 2020 THEN 'foia_7a_fy2010_fy2019'
        ELSE 'foia_7a_fy2020_present' END AS slice,
    slice IS DISTINCT FROM stem AS misfiled
FROM current_loans
