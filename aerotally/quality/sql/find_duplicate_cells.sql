SELECT table_name, origin_code, stopover_code, movement_code, service_code, measure_code, time_period,
       count(*) AS row_count, count(DISTINCT [obs_value]) AS distinct_values,
       min(obs_value) AS min_value, max(obs_value) AS max_value
FROM all_rows WHERE table_name <> 'airport_revisions' GROUP BY ALL HAVING count(*) > 1
