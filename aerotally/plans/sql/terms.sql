-- The terms that the statements share.
WITH all_rows AS (
    SELECT 'airport_obs' AS table_name, dataset, 0 AS release_no, NULL::TIMESTAMP AS published_at,
           NULL::TIMESTAMP AS fetched_at,
           base_code AS origin_code, stopover_code, movement_code, service_code, measure_code, time_period, obs_value
    FROM airport_obs
    UNION ALL
    SELECT 'territory_obs', dataset, 0, NULL, NULL,
           territory_code, stopover_code, movement_code, service_code, measure_code, time_period, obs_value
    FROM territory_obs
    UNION ALL
    SELECT 'airport_revisions', NULL, release_no, published_at, fetched_at,
           base_code, stopover_code, movement_code, service_code, measure_code, time_period, obs_value
    FROM (SELECT DISTINCT ON (revision_id) * FROM airport_revisions)
), levels AS (
    SELECT code,
           CASE WHEN code IS NULL THEN 'unknown'
                WHEN ends_with(code, '_O') THEN 'remainder'
                WHEN code IN ('ES_XES70', 'ES70', 'FOREIGN') THEN 'aggregate'
                WHEN regexp_full_match(code, '[A-Z]{2}') THEN 'country'
                WHEN regexp_full_match(code, 'ES[0-9]{2}') THEN 'community'
                WHEN regexp_full_match(code, 'ES70[0-9]') THEN 'island'
                ELSE 'airport' END AS place_level
    FROM (SELECT origin_code AS code FROM all_rows UNION SELECT stopover_code FROM all_rows)
), checked_rows AS (
    SELECT *,
           CASE WHEN origin_code IS NULL OR stopover_code IS NULL THEN 'null_place'
                WHEN coalesce(movement_code, '') NOT IN ('ARRIVAL', 'DEPARTURE', 'TOTAL') THEN 'bad_movement'
                WHEN coalesce(service_code, '') NOT IN ('COMMERCIAL', 'NON_REGULAR', 'OTHER', 'REGULAR')
                    THEN 'bad_service'
                WHEN coalesce(measure_code, '') NOT IN ('PASSENGERS', 'GOODS', 'MAIL', 'OPERATIONS') THEN 'bad_measure'
                WHEN NOT regexp_full_match(coalesce(time_period, ''), '((0[1-9]|1[0-2])/)?(19|20)[0-9]{2}')
                    THEN 'bad_period'
                WHEN obs_value NOT BETWEEN 0 AND 4294967295 THEN 'out_of_range' END AS reason
    FROM all_rows
), valid_rows AS (
    SELECT r.* EXCLUDE (reason), origin.place_level AS origin_level, stopover.place_level AS stopover_level,
           try_cast(right(time_period, 4) AS INTEGER) AS traffic_year,
           try_strptime(time_period, '%m/%Y')::DATE AS month_start
    FROM checked_rows r
    JOIN levels origin ON origin.code = origin_code
    JOIN levels stopover ON stopover.code = stopover_code
    WHERE reason IS NULL
), released_rows AS (
    SELECT *, origin_code AS base_code, origin_level = 'airport' AND stopover_level = 'airport' AS between_airports
    FROM valid_rows WHERE table_name <> 'territory_obs'
), airport_rows AS (
    SELECT * FROM released_rows WHERE table_name = 'airport_obs'
), territory_rows AS (
    SELECT *, origin_code AS territory_code FROM valid_rows WHERE table_name = 'territory_obs'
), released_cells AS (
    SELECT base_code, stopover_code, movement_code, service_code, measure_code, time_period, traffic_year, release_no,
           sum(obs_value)::BIGINT AS obs_value, min(published_at) AS published_at
    FROM released_rows GROUP BY ALL
), released_route_rows AS (
    SELECT * FROM released_rows
    WHERE month_start IS NOT NULL AND obs_value IS NOT NULL AND between_airports
      AND movement_code = 'TOTAL' AND service_code = 'COMMERCIAL'
), route_rows AS (
    SELECT * FROM released_route_rows WHERE table_name = 'airport_obs'
), passenger_months AS (
    SELECT base_code, stopover_code, month_start, sum(obs_value)::BIGINT AS passengers
    FROM route_rows WHERE measure_code = 'PASSENGERS' GROUP BY ALL
), passenger_years AS (
    SELECT base_code, stopover_code, traffic_year, sum(obs_value)::BIGINT AS passengers
    FROM route_rows WHERE measure_code = 'PASSENGERS' GROUP BY ALL
), wide_rows AS (
    SELECT table_name, release_no, origin_code, stopover_code, origin_level, stopover_level,
           movement_code, service_code, month_start, traffic_year,
           (list_position(['ARRIVAL', 'DEPARTURE', 'TOTAL'], movement_code) - 1)::SMALLINT AS aircraft_movement_id,
           (list_position(['COMMERCIAL', 'NON_REGULAR', 'OTHER', 'REGULAR'], service_code) - 1)::SMALLINT
               AS air_service_id,
           sum(obs_value) FILTER (measure_code = 'PASSENGERS')::BIGINT AS passengers,
           sum(obs_value) FILTER (measure_code = 'GOODS')::BIGINT AS goods,
           sum(obs_value) FILTER (measure_code = 'MAIL')::BIGINT AS mail,
           sum(obs_value) FILTER (measure_code = 'OPERATIONS')::BIGINT AS operations
    FROM valid_rows WHERE month_start IS NOT NULL GROUP BY ALL
), entries AS (
    SELECT * FROM gazetteer QUALIFY row_number() OVER (PARTITION BY ident ORDER BY gazetteer_id) = 1
), airports AS (
    SELECT code AS airport_code, min(label) AS airport_name, gazetteer_id, latitude_deg, longitude_deg, iso_country
    FROM (SELECT base_code AS code, base_en AS label FROM airport_obs
          UNION SELECT stopover_code, stopover_en FROM airport_obs)
    JOIN levels USING (code)
    LEFT JOIN entries ON ident = substr(code, 4)
    WHERE place_level = 'airport' GROUP BY ALL
), placed_airports AS (
    SELECT *, row_number() OVER (ORDER BY airport_code) - 1 AS airport_id,
           abs(latitude_deg) <= 90 AND abs(longitude_deg) <= 180 AS in_range
    FROM airports WHERE gazetteer_id IS NOT NULL
), territories AS (
    SELECT (row_number() OVER (ORDER BY code) - 1)::INTEGER AS territory_id, code AS territory_code,
           min(label) AS territory
    FROM (SELECT territory_code AS code, territory_es AS label FROM territory_obs
          UNION SELECT stopover_code, stopover_es FROM territory_obs)
    WHERE code IS NOT NULL GROUP BY code
), passenger_stopovers AS (
    SELECT stopover_code, stopover_en, place_level
    FROM airport_obs JOIN levels ON code = stopover_code WHERE dataset = 'passengers'
), listed_airfields AS (
    SELECT * FROM gazetteer
    JOIN (SELECT stopover_code AS iso_country, min(stopover_en) AS country_name
          FROM passenger_stopovers WHERE place_level = 'country' GROUP BY ALL) USING (iso_country)
), name_words AS (
    SELECT airport_name, list(DISTINCT word) AS words
    FROM (SELECT airport_name, unnest(regexp_extract_all(lower(airport_name), '[\p{L}\p{M}\p{N}]+')) AS word
          FROM (SELECT airport_name FROM airports UNION SELECT airport_name FROM gazetteer))
    WHERE word NOT IN ('airport', 'international') GROUP BY ALL
), name_matches AS (
    SELECT a.airport_code, g.*,
           len(list_intersect(x.words, y.words)) / len(list_distinct(x.words || y.words)) AS similarity
    FROM airports a
    JOIN gazetteer g ON g.iso_country = left(a.airport_code, 2)
    JOIN name_words x ON x.airport_name = a.airport_name
    JOIN name_words y ON y.airport_name = g.airport_name
    WHERE a.gazetteer_id IS NULL AND similarity >= 0.5
    QUALIFY row_number() OVER (PARTITION BY a.airport_code ORDER BY similarity DESC, g.ident, g.gazetteer_id) = 1
), links AS (
    SELECT place_code, parent_code FROM area_codes WHERE parent_code IS NOT NULL
    UNION SELECT place_code, parent_code FROM place_codes WHERE parent_code IS NOT NULL
)
