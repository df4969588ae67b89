WITH extracts AS (
    SELECT 'month' AS extract_name, * FROM territory_obs WHERE time_period = '07/2025' AND service_es = 'Comercial'
    UNION ALL BY NAME
    SELECT 'market' AS extract_name, * FROM territory_obs
    WHERE territory_code = 'ES70' AND stopover_code = 'GB' AND movement_es = 'Total' AND time_period = '07/2025'
    UNION ALL BY NAME
    SELECT 'base_month' AS extract_name, * FROM airport_obs WHERE base_code = 'ES_ZZHUBO' AND time_period = '06/2025'
    UNION ALL BY NAME
    SELECT 'cargo' AS extract_name, * FROM territory_obs WHERE dataset = 'cargo'
)
SELECT extract_name, nullif(dataset, '') AS dataset, nullif(coalesce(base_es, territory_es), '') AS origin_es,
       nullif(stopover_es, '') AS stopover_es, nullif(movement_es, '') AS movement_es,
       nullif(service_es, '') AS service_es, nullif(measure_es, '') AS measure_es,
       nullif(time_period, '') AS time_period, obs_value
FROM extracts
