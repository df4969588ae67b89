SELECT base_code, stopover_code, service_code, time_period,
       sum(obs_value) FILTER (kind = 'PASSENGERS ARRIVAL')::BIGINT AS passengers_in,
       sum(obs_value) FILTER (kind = 'PASSENGERS DEPARTURE')::BIGINT AS passengers_out,
       sum(obs_value) FILTER (kind = 'PASSENGERS TOTAL')::BIGINT AS passengers_total,
       sum(obs_value) FILTER (kind = 'GOODS ARRIVAL')::BIGINT AS goods_in,
       sum(obs_value) FILTER (kind = 'GOODS DEPARTURE')::BIGINT AS goods_out,
       sum(obs_value) FILTER (kind = 'GOODS TOTAL')::BIGINT AS goods_total,
       sum(obs_value) FILTER (kind = 'MAIL ARRIVAL')::BIGINT AS mail_in,
       sum(obs_value) FILTER (kind = 'MAIL DEPARTURE')::BIGINT AS mail_out,
       sum(obs_value) FILTER (kind = 'MAIL TOTAL')::BIGINT AS mail_total,
       sum(obs_value) FILTER (kind = 'OPERATIONS ARRIVAL')::BIGINT AS operations_in,
       sum(obs_value) FILTER (kind = 'OPERATIONS DEPARTURE')::BIGINT AS operations_out,
       sum(obs_value) FILTER (kind = 'OPERATIONS TOTAL')::BIGINT AS operations_total
FROM (SELECT *, measure_code || ' ' || movement_code AS kind FROM airport_rows) GROUP BY ALL
