WITH fact AS (
    SELECT *, origin_code AS territory_code FROM wide_rows WHERE table_name = 'territory_obs'
), island_groups AS (
    SELECT parent_code FROM links WHERE place_code <> parent_code AND place_code IN (SELECT territory_code FROM fact)
)
SELECT traffic_year, territory_code, stopover_code, movement_code, service_code, count(DISTINCT month_start) AS months,
       sum(passengers)::BIGINT AS passengers, sum(goods)::BIGINT AS goods, sum(mail)::BIGINT AS mail,
       sum(operations)::BIGINT AS operations
FROM fact ANTI JOIN island_groups ON parent_code = territory_code
WHERE stopover_code IN ('ES70', 'ES_XES70', 'FOREIGN') AND movement_code <> 'TOTAL' AND service_code <> 'COMMERCIAL'
GROUP BY traffic_year, CUBE (territory_code, stopover_code, movement_code, service_code)
