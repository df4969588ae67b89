WITH RECURSIVE reached AS (
    SELECT place_code AS stopover_code, parent_code AS area_code FROM links
    UNION SELECT stopover_code, parent_code FROM reached JOIN links ON place_code = area_code
)
SELECT base_code, area_code, measure_code, traffic_year,
       sum(obs_value)::BIGINT AS amount, count(DISTINCT stopover_code) AS stopovers
FROM airport_rows JOIN reached USING (stopover_code)
WHERE month_start IS NOT NULL AND obs_value IS NOT NULL AND movement_code = 'TOTAL' AND service_code = 'COMMERCIAL'
  AND stopover_level IN ('airport', 'remainder') AND area_code <> stopover_code
GROUP BY ALL
