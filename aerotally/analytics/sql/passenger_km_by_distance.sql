WITH lengths AS (
    SELECT r.*,
           2 * 6371 * asin(sqrt(least(1, sin(radians(s.latitude_deg - b.latitude_deg) / 2) ** 2
               + cos(radians(b.latitude_deg)) * cos(radians(s.latitude_deg))
               * sin(radians(s.longitude_deg - b.longitude_deg) / 2) ** 2))) AS km
    FROM passenger_years r
    JOIN placed_airports b ON b.airport_code = base_code AND b.in_range
    JOIN placed_airports s ON s.airport_code = stopover_code AND s.in_range
)
SELECT base_code, traffic_year, CASE WHEN km < 1500 THEN 'short' WHEN km < 4000 THEN 'medium' ELSE 'long' END AS haul,
       count(*) AS routes, sum(l.passengers)::BIGINT AS passengers, sum(l.passengers * km) AS passenger_km
FROM lengths l GROUP BY ALL
