SELECT release_no, base_code, stopover_code, movement_code, measure_code, time_period,
       coalesce(sum(obs_value) FILTER (service_code = 'COMMERCIAL'), 0)::BIGINT AS commercial_actual,
       coalesce(sum(obs_value) FILTER (service_code <> 'COMMERCIAL'), 0)::BIGINT AS parts_sum,
       commercial_actual - parts_sum AS difference
FROM released_rows WHERE table_name = 'airport_revisions'
GROUP BY release_no, base_code, stopover_code, movement_code, measure_code, time_period
HAVING abs(difference) > 1e-6 + 1e-5 * parts_sum
