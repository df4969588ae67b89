SELECT base_code, stopover_code, movement_code, measure_code, time_period,
       coalesce(sum(obs_value) FILTER (service_code = 'COMMERCIAL'), 0)::BIGINT AS commercial_actual,
       sum(obs_value) FILTER (service_code = 'REGULAR')::BIGINT AS regular,
       sum(obs_value) FILTER (service_code = 'NON_REGULAR')::BIGINT AS non_regular,
       sum(obs_value) FILTER (service_code = 'OTHER')::BIGINT AS other_services,
       coalesce(regular, 0) + coalesce(non_regular, 0) + coalesce(other_services, 0) AS parts_sum,
       commercial_actual - parts_sum AS difference, abs(difference) <= 1e-6 + 1e-5 * abs(parts_sum) AS is_valid
FROM airport_obs GROUP BY base_code, stopover_code, movement_code, measure_code, time_period
