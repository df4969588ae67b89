SELECT base_code, traffic_year,
       row_number() OVER (PARTITION BY base_code, traffic_year ORDER BY passengers DESC, stopover_code)::INTEGER
           AS route_rank,
       stopover_code, passengers,
       passengers / sum(passengers) OVER (PARTITION BY base_code, traffic_year) AS passenger_share
FROM passenger_years WHERE passengers > 0 QUALIFY route_rank <= 5
