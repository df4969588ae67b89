SELECT table_name, origin_code, stopover_code, service_code, measure_code, time_period,
       coalesce(sum(obs_value) FILTER (movement_code = 'ARRIVAL'), 0)::BIGINT AS arrivals,
       coalesce(sum(obs_value) FILTER (movement_code = 'DEPARTURE'), 0)::BIGINT AS departures,
       coalesce(sum(obs_value) FILTER (movement_code = 'TOTAL'), 0)::BIGINT AS published,
       published - arrivals - departures AS difference
FROM valid_rows WHERE table_name <> 'airport_revisions'
GROUP BY table_name, origin_code, stopover_code, service_code, measure_code, time_period
HAVING bool_or(movement_code <> 'TOTAL') AND abs(difference) > 1e-6 + 1e-5 * (arrivals + departures)
