WITH headline AS (
    SELECT * FROM valid_rows
    WHERE month_start IS NOT NULL AND obs_value IS NOT NULL AND movement_code = 'TOTAL' AND service_code = 'COMMERCIAL'
), published AS (
    SELECT origin_code AS territory_code, measure_code, month_start, sum(obs_value)::BIGINT AS territory_value
    FROM headline WHERE table_name = 'territory_obs' AND stopover_code = 'TOTAL' GROUP BY ALL
), reported AS (
    SELECT territory_code, measure_code, month_start, sum(obs_value)::BIGINT AS amount
    FROM headline JOIN place_codes ON place_code = origin_code
    WHERE table_name = 'airport_obs' AND stopover_code IN ('ES', 'FOREIGN') GROUP BY ALL
)
SELECT published.*, coalesce(amount, 0) AS airport_value, territory_value - airport_value AS difference,
       abs(difference) <= 1e-6 + 1e-5 * airport_value AS is_valid
FROM published NATURAL LEFT JOIN reported WHERE territory_code IN (SELECT territory_code FROM place_codes)
