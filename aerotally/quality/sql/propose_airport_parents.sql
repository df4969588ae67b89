WITH RECURSIVE above AS (
    SELECT place_code, parent_code FROM links
    UNION SELECT a.place_code, l.parent_code FROM above a JOIN links l ON l.place_code = a.parent_code
), cells AS (
    SELECT base_code, measure_code, month_start, stopover_code AS code, stopover_level, sum(obs_value) AS amount
    FROM airport_rows
    WHERE month_start IS NOT NULL AND obs_value IS NOT NULL AND movement_code = 'TOTAL' AND service_code = 'COMMERCIAL'
    GROUP BY ALL
), beneath AS (
    SELECT base_code, measure_code, month_start, parent_code AS code, sum(amount) AS listed
    FROM cells c JOIN links ON place_code = c.code GROUP BY ALL
), excesses AS (
    SELECT base_code, measure_code, month_start, code AS area_code, amount - coalesce(listed, 0) AS amount
    FROM cells NATURAL LEFT JOIN beneath WHERE code IN (SELECT parent_code FROM links)
), flown AS (
    SELECT *, count(*) OVER (PARTITION BY code) AS figures FROM cells WHERE stopover_level = 'airport' AND amount > 0
)
SELECT code AS airport_code, area_code, count(*) AS explained, figures
FROM flown NATURAL JOIN excesses ANTI JOIN above ON place_code = code AND parent_code = area_code
GROUP BY code, area_code, figures HAVING explained >= 3 AND 2 * explained > figures
QUALIFY row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, area_code) = 1
