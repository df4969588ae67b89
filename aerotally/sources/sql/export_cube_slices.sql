SELECT base_code, nullif(base_es, '') AS base_es, nullif(stopover_es, '') AS stopover_es,
       nullif(service_es, '') AS service_es, time_period, obs_value
FROM airport_obs WHERE dataset = 'passengers' AND time_period = '06/2025' AND base_code <> ''
