WITH labels AS (
    SELECT time_period, count(*) AS row_count,
           CASE WHEN regexp_full_match(time_period, '(0[1-9]|1[0-2])/(19|20)[0-9]{2}') THEN 'month'
                WHEN regexp_full_match(time_period, '(19|20)[0-9]{2}') THEN 'year' ELSE 'invalid' END AS grain
    FROM all_rows WHERE table_name <> 'airport_revisions' GROUP BY ALL
)
SELECT time_period, grain,
       CASE WHEN grain <> 'invalid' THEN try_strptime(time_period, ['%m/%Y', '%Y'])::DATE END AS period_start,
       (period_start + to_months(if(grain = 'year', 12, 1)))::DATE - 1 AS period_end, row_count
FROM labels
