WITH sums AS (
    SELECT table_name, origin_code, stopover_code, movement_code, measure_code, time_period, traffic_year,
           coalesce(sum(obs_value) FILTER (service_code = 'COMMERCIAL'), 0) AS total,
           coalesce(sum(obs_value) FILTER (service_code <> 'COMMERCIAL'), 0) AS parts
    FROM valid_rows WHERE table_name <> 'airport_revisions' GROUP BY ALL
)
SELECT table_name, measure_code, traffic_year, count(*) AS checks,
       count(*) FILTER (abs(total - parts) > 1e-6 + 1e-5 * parts) AS violations,
       max(abs(total - parts))::BIGINT AS max_difference, violations = 0 AS all_valid
FROM sums GROUP BY table_name, measure_code, traffic_year
