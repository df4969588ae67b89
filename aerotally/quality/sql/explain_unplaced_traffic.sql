SELECT base_code, measure_code, traffic_year,
       coalesce(sum(obs_value) FILTER (stopover_code IN ('ES', 'FOREIGN')), 0)::BIGINT AS published,
       coalesce(sum(obs_value) FILTER (airport_id IS NOT NULL), 0)::BIGINT AS matched,
       coalesce(sum(obs_value) FILTER (stopover_level = 'airport' AND airport_id IS NULL), 0)::BIGINT AS unmatched,
       coalesce(sum(obs_value) FILTER (stopover_level = 'remainder'), 0)::BIGINT AS remainder,
       published - matched - unmatched - remainder AS unexplained
FROM airport_rows LEFT JOIN placed_airports ON airport_code = stopover_code
WHERE month_start IS NOT NULL AND movement_code = 'TOTAL' AND service_code = 'COMMERCIAL' AND origin_level = 'airport'
GROUP BY base_code, measure_code, traffic_year
