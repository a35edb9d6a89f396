-- The installed base with its last date of support read from the text.
SELECT *,
       CASE WHEN coalesce(ldos, '') IN ('', 'nan', 'NaT', 'None') THEN TIMESTAMP '2100-01-01'
            WHEN regexp_full_match(ldos, '\d{4}[-/]\d\d[-/]\d\d \d\d:\d\d:\d\d')
            THEN try_strptime(replace(ldos, '/', '-'), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(ldos, '\d\d?[-/]\d\d?[-/]\d{4} 0:00')
            THEN try_strptime(replace(ldos, '/', '-'), '%m-%d-%Y 0:00') END AS support_end,
       coalesce(support_end < TIMESTAMP '2024-03-05', true) AS ended
FROM installed_base
