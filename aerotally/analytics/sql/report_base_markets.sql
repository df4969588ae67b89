WITH countries AS (
    SELECT code, min(label) AS label
    FROM (SELECT base_code AS code, base_en AS label FROM airport_obs
          UNION SELECT stopover_code, stopover_en FROM airport_obs)
    WHERE regexp_full_match(code, '[A-Z]{2}') GROUP BY code
)
SELECT origin_code AS base_airport_code, s.iso_country AS stopover_country_code, label AS stopover_country_name,
       service_code, traffic_year, sum(passengers)::BIGINT AS passengers, sum(goods)::BIGINT AS goods,
       sum(mail)::BIGINT AS mail, sum(operations)::BIGINT AS operations
FROM wide_rows
JOIN placed_airports b ON b.airport_code = origin_code
JOIN placed_airports s ON s.airport_code = stopover_code
LEFT JOIN countries ON code = s.iso_country
WHERE table_name = 'airport_obs' AND movement_code = 'TOTAL' AND service_code <> 'COMMERCIAL'
GROUP BY ALL
