WITH cells AS (
    SELECT territory_code, stopover_code, movement_code, service_code, measure_code, time_period,
           sum(obs_value)::BIGINT AS published
    FROM territory_rows WHERE obs_value IS NOT NULL GROUP BY ALL
), beneath AS (
    SELECT parent_code AS territory_code, stopover_code, movement_code, service_code, measure_code, time_period,
           sum(published)::BIGINT AS amount, count(*) AS members
    FROM cells c JOIN links ON place_code = c.territory_code GROUP BY ALL
)
SELECT cells.*, coalesce(amount, 0) AS islands_sum, coalesce(members, 0) AS islands,
       published - islands_sum AS difference
FROM cells NATURAL LEFT JOIN beneath
WHERE territory_code IN (SELECT territory_code FROM beneath) AND abs(difference) > 1e-6 + 1e-5 * islands_sum
