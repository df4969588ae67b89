SELECT iso_country AS country_code, traffic_year, service_code,
       sum(w.passengers)::BIGINT AS passengers, sum(goods)::BIGINT AS goods, sum(mail)::BIGINT AS mail,
       sum(w.operations)::BIGINT AS operations, count(DISTINCT (origin_code, stopover_code)) AS routes,
       sum(w.passengers) / nullif(sum(w.operations), 0) AS passengers_per_operation
FROM wide_rows w JOIN airports ON airport_code = stopover_code
WHERE table_name = 'airport_obs' AND origin_level = 'airport'
  AND movement_code = 'TOTAL' AND service_code <> 'COMMERCIAL'
GROUP BY ALL
