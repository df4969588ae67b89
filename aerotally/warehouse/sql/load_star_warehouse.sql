SELECT if(w.table_name = 'airport_obs', 'TrafficPerAirport', 'TrafficPerTerritory') AS table_name, traffic_year,
       count(*) AS row_count, sum(passengers)::BIGINT AS passengers, sum(goods)::BIGINT AS goods,
       sum(mail)::BIGINT AS mail, sum(operations)::BIGINT AS operations
FROM wide_rows w
WHERE w.table_name = 'territory_obs'
   OR (w.table_name = 'airport_obs' AND origin_code IN (SELECT airport_code FROM placed_airports)
                                    AND stopover_code IN (SELECT airport_code FROM placed_airports))
GROUP BY ALL
UNION ALL BY NAME SELECT 'Territory' AS table_name, count(*) AS row_count FROM territories
UNION ALL BY NAME SELECT 'Airport' AS table_name, count(*) AS row_count FROM placed_airports
UNION ALL BY NAME
SELECT 'AircraftMovement' AS table_name, count(DISTINCT movement_code) AS row_count FROM all_rows r
WHERE r.table_name <> 'airport_revisions' AND movement_code IN ('ARRIVAL', 'DEPARTURE', 'TOTAL')
UNION ALL BY NAME
SELECT 'AirService' AS table_name, count(DISTINCT service_code) AS row_count FROM all_rows r
WHERE r.table_name <> 'airport_revisions' AND service_code IN ('COMMERCIAL', 'NON_REGULAR', 'OTHER', 'REGULAR')
