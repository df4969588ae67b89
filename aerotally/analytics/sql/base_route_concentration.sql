WITH ranked AS (
    SELECT base_code, traffic_year, passengers AS amount,
           sum(passengers) OVER (PARTITION BY base_code, traffic_year) AS total,
           sum(passengers) OVER (PARTITION BY base_code, traffic_year ORDER BY passengers DESC, stopover_code) AS so_far
    FROM passenger_years WHERE passengers > 0
)
SELECT base_code, traffic_year, count(*) AS routes, sum(amount)::BIGINT AS passengers,
       sum((amount / total) ** 2) AS concentration, max(amount / total) AS top_share,
       count(*) FILTER (5 * so_far < 4 * total) + 1 AS routes_for_80
FROM ranked GROUP BY ALL
