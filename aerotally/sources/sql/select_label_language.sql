SELECT dataset, territory_code, territory_es AS territory_name, stopover_code, stopover_es AS stopover_name,
       movement_code, movement_es AS movement_name, service_code, service_es AS service_name,
       measure_code, measure_es AS measure_name, time_period, obs_value
FROM territory_obs
