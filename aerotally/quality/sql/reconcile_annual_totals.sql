SELECT base_code, stopover_code, movement_code, service_code, measure_code, traffic_year,
       sum(obs_value) FILTER (month_start IS NULL)::BIGINT AS published,
       coalesce(sum(obs_value) FILTER (month_start IS NOT NULL), 0)::BIGINT AS months_sum,
       count(DISTINCT month_start) FILTER (obs_value IS NOT NULL) AS months_present,
       published - months_sum AS difference
FROM airport_rows GROUP BY base_code, stopover_code, movement_code, service_code, measure_code, traffic_year
HAVING abs(difference) > 1e-6 + 1e-5 * months_sum
