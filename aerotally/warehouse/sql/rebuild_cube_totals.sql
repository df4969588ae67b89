SELECT territory_code, stopover_code,
       if(mask & 1 > 0, 'TOTAL', movement_code) AS movement_code,
       if(mask & 2 > 0, 'COMMERCIAL', service_code) AS service_code, measure_code,
       if(mask & 4 > 0, right(time_period, 4), time_period) AS time_period,
       sum(obs_value)::BIGINT AS obs_value, count(*) AS detail_rows
FROM (SELECT *, unnest(range(1, 8)) AS mask FROM territory_rows
      WHERE month_start IS NOT NULL AND obs_value IS NOT NULL
        AND movement_code <> 'TOTAL' AND service_code <> 'COMMERCIAL')
GROUP BY ALL
