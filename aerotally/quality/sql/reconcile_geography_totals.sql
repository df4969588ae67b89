WITH cells AS (
    SELECT base_code, stopover_code, movement_code, service_code, measure_code, time_period,
           sum(obs_value)::BIGINT AS published
    FROM airport_rows WHERE obs_value IS NOT NULL GROUP BY ALL
), beneath AS (
    SELECT base_code, parent_code AS stopover_code, movement_code, service_code, measure_code, time_period,
           sum(published)::BIGINT AS amount, count(*) AS members
    FROM cells c JOIN links ON place_code = c.stopover_code GROUP BY ALL
)
SELECT cells.*, coalesce(amount, 0) AS children_sum, coalesce(members, 0) AS children,
       published - children_sum AS difference
FROM cells NATURAL LEFT JOIN beneath
WHERE stopover_code IN (SELECT parent_code FROM links) AND abs(difference) > 1e-6 + 1e-5 * children_sum
