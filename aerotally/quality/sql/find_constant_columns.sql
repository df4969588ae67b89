WITH stacked AS (
    SELECT 'airport_obs' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM airport_obs)
    UNPIVOT INCLUDE NULLS (member_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
    UNION ALL
    SELECT 'territory_obs', * FROM (SELECT COLUMNS(*)::VARCHAR FROM territory_obs)
    UNPIVOT INCLUDE NULLS (member_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset))))
)
SELECT table_name, dataset, column_name, min(member_value) AS constant_value,
       count(*) - count(member_value) AS null_count
FROM stacked GROUP BY ALL HAVING count(DISTINCT member_value) <= 1
