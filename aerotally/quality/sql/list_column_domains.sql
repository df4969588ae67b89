SELECT 'airport_obs' AS table_name, column_name, member_value, count(*) AS row_count
FROM airport_obs UNPIVOT INCLUDE NULLS (member_value FOR column_name IN (COLUMNS(* EXCLUDE (time_period, obs_value))))
GROUP BY ALL
UNION ALL
SELECT 'territory_obs', column_name, member_value, count(*)
FROM territory_obs UNPIVOT INCLUDE NULLS (member_value FOR column_name IN (COLUMNS(* EXCLUDE (time_period, obs_value))))
GROUP BY ALL
