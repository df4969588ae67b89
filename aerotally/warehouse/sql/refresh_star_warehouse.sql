WITH keys AS (
    SELECT code AS airport_code, row_number() OVER (ORDER BY min(release_no), code) - 1 AS airport_id
    FROM (SELECT unnest([origin_code, stopover_code]) AS code, release_no FROM all_rows
          WHERE table_name <> 'territory_obs')
    JOIN levels USING (code)
    WHERE place_level = 'airport' GROUP BY code
), sources AS (
    SELECT 1 AS precedence, 'override' AS position_source, airport_code, latitude_deg, longitude_deg
    FROM airport_overrides WHERE abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180
    QUALIFY row_number() OVER (PARTITION BY airport_code ORDER BY entered_at DESC, override_id DESC) = 1
    UNION ALL SELECT 2, 'ident', airport_code, latitude_deg, longitude_deg
              FROM keys JOIN entries ON ident = substr(airport_code, 4)
    UNION ALL SELECT 3, 'name', airport_code, latitude_deg, longitude_deg FROM name_matches
    UNION ALL SELECT 4, 'none', airport_code, NULL, NULL FROM keys
), positions AS (
    SELECT * FROM keys JOIN sources USING (airport_code)
    QUALIFY precedence = min(precedence) OVER (PARTITION BY airport_code)
)
SELECT b.airport_id AS base_airport_id, s.airport_id AS stopover_airport_id, movement_code, service_code, month_start,
       stopover_code, position_source, latitude_deg AS latitude, longitude_deg AS longitude, release_no,
       passengers, goods, mail, operations
FROM wide_rows JOIN keys b ON b.airport_code = origin_code JOIN positions s ON s.airport_code = stopover_code
WHERE table_name <> 'territory_obs'
QUALIFY release_no = max(release_no) OVER (PARTITION BY origin_code, traffic_year)
