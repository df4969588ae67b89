SELECT origin_code AS base_code, stopover_code, movement_code, service_code, month_start, release_no,
       passengers, goods, mail, operations
FROM wide_rows
WHERE table_name <> 'territory_obs' AND origin_level = 'airport' AND stopover_level = 'airport'
QUALIFY release_no = max(release_no) OVER (PARTITION BY origin_code, traffic_year)
