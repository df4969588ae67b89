WITH newest AS (
    SELECT base_code, traffic_year, max(release_no) AS release_no FROM released_cells WHERE release_no > 0 GROUP BY ALL
), compared AS (
    SELECT base_code, stopover_code, movement_code, service_code, measure_code, time_period, traffic_year,
           a.obs_value AS old_value, b.obs_value AS new_value,
           CASE WHEN a.release_no IS NULL THEN 'added' WHEN b.release_no IS NULL THEN 'removed'
                WHEN a.obs_value IS DISTINCT FROM b.obs_value THEN 'changed' END AS change_kind
    FROM (SELECT * FROM released_cells WHERE release_no = 0) a
    FULL JOIN (SELECT * FROM released_cells JOIN newest USING (base_code, traffic_year, release_no)) b
    USING (base_code, stopover_code, movement_code, service_code, measure_code, time_period, traffic_year)
)
SELECT base_code, stopover_code, movement_code, service_code, measure_code, time_period,
       release_no, old_value, new_value, change_kind
FROM compared JOIN newest USING (base_code, traffic_year) WHERE change_kind IS NOT NULL
