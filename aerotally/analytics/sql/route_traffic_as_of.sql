SELECT base_code, stopover_code, measure_code, traffic_year, release_no, sum(obs_value)::BIGINT AS amount
FROM (SELECT * FROM released_route_rows WHERE release_no = 0 OR greatest(published_at, fetched_at) < '2025-12-01'
      QUALIFY release_no = max(release_no) OVER (PARTITION BY base_code, traffic_year))
GROUP BY ALL
