SELECT base_code, measure_code, month_start, release_no, sum(obs_value)::BIGINT AS amount,
       count(DISTINCT stopover_code) AS routes
FROM (SELECT * FROM released_route_rows
      QUALIFY release_no = max(release_no) OVER (PARTITION BY base_code, traffic_year))
GROUP BY ALL
