WITH markets (market, stopover, sign) AS (
    VALUES ('home_islands', 'ES70', 1), ('mainland', 'ES_XES70', 1), ('DE', 'DE', 1), ('GB', 'GB', 1),
           ('other_foreign', 'FOREIGN', 1), ('other_foreign', 'DE', -1), ('other_foreign', 'GB', -1)
), amounts AS (
    SELECT territory_code, traffic_year, market,
           coalesce(sum(sign * obs_value) FILTER (stopover = stopover_code), 0)::BIGINT AS passengers
    FROM (SELECT *, unnest((SELECT list(markets) FROM markets), recursive := true) FROM territory_rows)
    WHERE month_start IS NOT NULL AND measure_code = 'PASSENGERS'
      AND movement_code = 'ARRIVAL' AND service_code = 'COMMERCIAL'
    GROUP BY ALL
)
SELECT *, passengers / nullif(sum(passengers) OVER (PARTITION BY territory_code, traffic_year), 0) AS market_share
FROM amounts
